"""Writers for report files and stored tables."""
