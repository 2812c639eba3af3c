"""DataFrame-to-DataFrame operators: message classification, change events, state, analytics."""
