"""DataFrame-to-DataFrame operators: validation, cleaning, profiling and estimates."""
