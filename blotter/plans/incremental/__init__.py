"""Incrementally merge new deliveries into stored tables without rereading earlier deliveries."""
