"""Streaming jobs that update tables incrementally as deliveries and updates arrive.

Each job processes all available data in its `source` folder and returns the stored result. If
`every` sets a trigger interval, such as "5 minutes", it keeps running instead. Restarting with the
same `output` folder resumes from the checkpoint. No job uses a watermark, so late data is kept.
"""

from dinescope.streaming.cleaning import stream_clean_files, stream_clean_updates
from dinescope.streaming.current import stream_current_listings
from dinescope.streaming.loading import stream_load_star
from dinescope.streaming.monitors import (
    stream_unmapped_locations,
    stream_zone_daily_stats,
)
from dinescope.streaming.ranking import stream_top_neighbourhoods

__all__ = [
    "stream_clean_files",
    "stream_clean_updates",
    "stream_current_listings",
    "stream_load_star",
    "stream_top_neighbourhoods",
    "stream_unmapped_locations",
    "stream_zone_daily_stats",
]
