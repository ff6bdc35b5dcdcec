"""Orders reconstructed from purchase events, and item affinity analysis."""
