"""Small hand-made inputs with hand-derived expected results.

The set log below is invented for the tests; each line exercises one rule of the
RPE fill or the summary (see the comments in the tests).
"""

import textwrap
from pathlib import Path

EXPORT_CSV = textwrap.dedent(
    '''\
    Date,Workout Name,Exercise Name,Set Order,Weight,Reps,RPE,Notes
    2024-01-29 18:00:00,Push,Bench,1,100,5,8,"paused, ""strict"""
    2024-01-29 18:00:00,Push,Bench,2,100,5,,
    2024-01-29 18:00:00,Push,Bench,W,60,10,,
    2024-01-29 18:00:00,Push,Dip,1,0,12,,
    2024-01-29 18:00:00,Push,Cable Fly,1,20,15,9.5,
    2024-02-01 18:00:00,Push,Bench,1,100,5,N/A,
    2024-02-04 23:59:59,Legs,Squat,1,120,5,,
    2024-02-05 00:00:00,Legs,Squat,1,120,5,9,
    2024-02-05 00:00:00,Legs,Squat,2,,5,10,
    2024-02-05 00:00:00,Legs,Squat,,120,5,6,
    2024-02-05 00:00:00,Legs,Squat,3,120,NaN,6,
    2024-02-05 07:00:00,Legs,Squat,1,122.5,3,,
    2024-02-07 18:00:00,,Bench,1,100,5,6.5,
    2024-02-09 18:00:00,Push,Bench,1,100,5,,
    2024-02-09 18:00:00,Push,,1,50,5,10,
    ,Push,Bench,1,100,5,10,
    '''
)

BODY_PARTS = {"Bench": "Chest", "Dip": "Chest", "Squat": "Legs"}

# row_seq -> (final rpe, rpe_was_imputed); rows 9 to 11 are incomplete.
EXPECTED_RPE = {
    1: (8.0, False),
    2: (8.0, True),
    3: (8.0, True),
    4: (9.5, True),
    5: (9.5, False),
    6: (8.0, True),
    7: (7.0, True),
    8: (9.0, False),
    12: (7.0, True),
    13: (6.5, False),
    14: (6.5, True),
    15: (6.5, False),
    16: (7.0, False),
}

EXPECTED_SUMMARY = [
    ("2024-01-29", "2024-01-01", "Chest", "Push", "Bench", 3, 1600.0, 20.0, 24.0),
    ("2024-01-29", "2024-01-01", "Chest", "Push", "Dip", 1, 0.0, 12.0, 9.5),
    ("2024-01-29", "2024-02-01", "Chest", "Push", "Bench", 1, 500.0, 5.0, 8.0),
    ("2024-01-29", "2024-02-01", "Legs", "Legs", "Squat", 1, 600.0, 5.0, 7.0),
    ("2024-02-05", "2024-02-01", "Chest", "Push", "Bench", 1, 500.0, 5.0, 6.5),
    ("2024-02-05", "2024-02-01", "Legs", "Legs", "Squat", 2, 967.5, 8.0, 16.0),
]


def write_export(folder: str, athlete_id: int = 1, name: str = "export.csv", text: str = EXPORT_CSV) -> str:
    """Write the export under ``athlete_id=<id>/`` and return the landing folder."""
    target = Path(folder) / f"athlete_id={athlete_id}"
    target.mkdir(parents=True, exist_ok=True)
    (target / name).write_text(text, encoding="utf-8")
    return folder
