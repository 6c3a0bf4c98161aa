"""Team ratings from finished, validated matches."""
