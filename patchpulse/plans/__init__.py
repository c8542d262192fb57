"""Report plans: the review model and whole report jobs."""
