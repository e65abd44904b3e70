"""Table-to-table jobs that chain the operators and store each layer."""
