"""Whole jobs: pipelines composed from the operators, one function per job."""
