"""The detection jobs on streams: per-key state under an event-time watermark."""
