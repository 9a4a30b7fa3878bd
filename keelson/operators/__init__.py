"""DataFrame operators: frames, category encoding, evaluation, profiling and trees."""
