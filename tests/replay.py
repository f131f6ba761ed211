"""Reference implementation of the live service that replays events one at a time using plain dictionaries."""

import re
from collections import Counter
from datetime import datetime

from tallyhall import Settings

SETTINGS = Settings()
LEADERBOARD_LINK = "groupleaderboarddirectlink"


def count_by_region(
    table: dict[int, dict],
    region_col: str,
    reachable_flag: tuple[str, bool],
    last_seen_col: str,
    since: datetime,
) -> list[dict]:
    total = Counter()
    reachable = Counter()
    active = Counter()
    for row in table.values():
        total[row.get(region_col)] += 1
        reachable[row.get(region_col)] += reachable_flag in row.items()
        active[row.get(region_col)] += (
            reachable_flag in row.items() and (row.get(last_seen_col) or since) > since
        )
    regions = sorted(total, key=lambda region: (-total[region], region is None, region))
    return [
        {
            region_col: region,
            "total": total[region],
            "reachable": reachable[region],
            "active": active[region],
        }
        for region in regions
    ]
