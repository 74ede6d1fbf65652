"""Graduate-outcome report jobs (``jobs``) and their reference SQL."""
