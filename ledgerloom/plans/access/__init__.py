"""Jobs for privileged access groups: membership, administrators and overdue removals."""
