"""End-to-end jobs: task conditions, category and conversion reports, warehouse loads."""
