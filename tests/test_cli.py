from datetime import date, datetime, timezone

from tenderlake.catalog import discover_entry_points
from tenderlake.cli import build_parser

NOW = datetime(2027, 3, 1, 2, 0, tzinfo=timezone.utc)


def test_every_entry_point_is_a_command():
    parser = build_parser(NOW)
    for name in discover_entry_points():
        assert parser.parse_args([name, "folder"]).command == name
