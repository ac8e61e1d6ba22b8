"""The platform's workloads as DataFrame -> DataFrame transforms (no actions inside)."""
