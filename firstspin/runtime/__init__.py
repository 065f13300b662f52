"""Support for jobs with several Spark actions: shared storage, staging and concurrency."""
