"""Table sources, message sinks, and storage for ledgers and results."""
