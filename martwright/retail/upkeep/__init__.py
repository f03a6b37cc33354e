"""Table maintenance: physical layout, lifecycle management and data sharing."""
