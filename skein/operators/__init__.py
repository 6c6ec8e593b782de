"""DataFrame operators: sampling, profiling, schemas, fitted transforms, training, evaluation."""
