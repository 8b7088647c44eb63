"""Run operators as restartable Structured Streaming jobs."""

from eventlens.streaming.carry import Feed, MicroBatch, follow
from eventlens.streaming.lateness import start_dropping_late, start_ranking
from eventlens.streaming.patterns import (
    decided_attempts,
    find_sequences,
    start_matching,
    waiting_attempts,
)
from eventlens.streaming.runs import StreamRun, Until, replay, streaming_job

__all__ = [
    "Feed",
    "MicroBatch",
    "StreamRun",
    "Until",
    "decided_attempts",
    "find_sequences",
    "follow",
    "replay",
    "start_dropping_late",
    "start_matching",
    "start_ranking",
    "streaming_job",
    "waiting_attempts",
]
