"""New-undergraduate intake jobs (``jobs``) and their reference SQL."""
