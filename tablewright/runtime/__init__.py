"""What every job needs from its surroundings: a session, shared storage, threads and a place for reports."""
