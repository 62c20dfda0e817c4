"""Reference SQL files, one per job, named after the job."""
