"""Column expressions over lines, vectors and sketches."""
