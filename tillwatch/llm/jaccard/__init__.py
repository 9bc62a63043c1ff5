"""An exact Jaccard self-join on word shingles that uses relationships between sets to prune comparisons."""
