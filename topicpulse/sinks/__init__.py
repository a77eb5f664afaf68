"""Writers for the jobs' outputs."""
