"""DataFrame transformations. None of them processes an entire table or group in a single task."""
