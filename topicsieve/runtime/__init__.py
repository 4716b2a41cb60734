"""What every job needs from the cluster: a session, shared files, scratch space and size checks."""
