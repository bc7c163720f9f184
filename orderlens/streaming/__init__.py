"""Structured Streaming versions of the order-feed monitors and of the revenue report."""
