"""Structured Streaming jobs over a captured topic: decoders, counters, word counts and
online recommendations. Results land in versioned keyed stores so replays are harmless."""
