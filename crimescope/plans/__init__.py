"""End-to-end jobs built from the operators: preparation, warehouse, search, requests and models."""
