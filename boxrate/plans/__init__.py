"""End-to-end jobs: read the input tables from a folder and run one job."""
