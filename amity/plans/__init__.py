"""End-to-end jobs: read inputs by location, run the operators, write outputs."""
