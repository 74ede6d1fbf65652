"""Program-by-gender headcount jobs (``jobs``) and their reference SQL."""
