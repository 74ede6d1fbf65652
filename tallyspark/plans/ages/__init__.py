"""Age-distribution jobs (``jobs``) and their reference SQL."""
