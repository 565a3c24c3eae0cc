"""Jobs that read, transform and write: sync runs and corpus maintenance."""
