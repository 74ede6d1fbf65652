"""Jobs that join facts from workbooks and reports."""
