"""Individual steps of the five applications, for inspecting intermediate results."""
