"""Bidder answers kept current while bids arrive as a stream."""
