"""Units-enrolled report jobs (``jobs``) and their reference SQL."""
