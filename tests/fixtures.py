"""Small monitored files built by the tests. The figures are made up for the tests."""

from __future__ import annotations

import os

HOME_CSV = """Year,Count,Max,Min
2021,140,910000,52000
2018,90,700000,40000
2019,120,"750,000",45000
2020,,820000,
,5,1000,10
"""

CAR_CSV = """Year,Count,Note
2020,310,fleet
2017,250,old
2019,007,
"""

POOL_CSV = """Year,Rollover Current Year <=5%,Rollover Current Year <=10%,Rollover Current Year <=15%,Rollover Current Year <=25%,Rollover Current Year >25%
2020,11,21,31,41,51
2018,9,19,29,39,49
2019,10,,30,40,50
"""

B = ["Rollover Current Year <=5%", "Rollover Current Year <=10%", "Rollover Current Year <=15%",
     "Rollover Current Year <=25%", "Rollover Current Year >25%"]

GOLDEN = {
    "home.csv": [
        {"Year": "2019", "Count": "120", "Max": "750,000", "Min": "45000"},
        {"Year": "2020", "Count": None, "Max": "820000", "Min": None},
        {"Year": "2021", "Count": "140", "Max": "910000", "Min": "52000"},
    ],
    "home.csv_bar_graph": {
        "title": "home.csv", "x_axis_label": "Year", "y_axis_label": "Values", "rotated": True,
        "data": {"max": ["750,000", "820000", "910000"], "min": ["45000", None, "52000"]},
        "categories": ["2019", "2020", "2021"],
    },
    "home.csv_count_x_year": {
        "title": "home.csv", "x_axis_label": "Year", "y_axis_label": "Values", "rotated": False,
        "data": {"count": ["120", None, "140"]},
        "categories": ["2019", "2020", "2021"],
    },
    "car.csv": [
        {"Year": "2019", "Count": "007", "Note": None},
        {"Year": "2020", "Count": "310", "Note": "fleet"},
    ],
    "car.csv_count_x_year": {
        "title": "car.csv", "x_axis_label": "Year", "y_axis_label": "Values", "rotated": False,
        "data": {"count": ["007", "310"]},
        "categories": ["2019", "2020"],
    },
    "pool.csv": [
        {"Year": "2019", B[0]: "10", B[1]: None, B[2]: "30", B[3]: "40", B[4]: "50"},
        {"Year": "2020", B[0]: "11", B[1]: "21", B[2]: "31", B[3]: "41", B[4]: "51"},
    ],
    "pool.csv_line": {
        "title": "pool.csv", "x_axis_label": "Year", "y_axis_label": "Values",
        "data": {
            B[0]: [["2019", "10"], ["2020", "11"]],
            B[1]: [["2019", None], ["2020", "21"]],
            B[2]: [["2019", "30"], ["2020", "31"]],
            B[3]: [["2019", "40"], ["2020", "41"]],
            B[4]: [["2019", "50"], ["2020", "51"]],
        },
    },
    "pool.csv_vertical_bar": {
        "title": "pool.csv", "x_axis_label": "Year", "y_axis_label": "Values", "rotated": False,
        "data": {"2019": ["10", None, "30", "40", "50"], "2020": ["11", "21", "31", "41", "51"]},
        "categories": B,
    },
}


def write_files(folder: str, files: dict[str, str]) -> dict[str, str]:
    """Write each text under folder/name and return name -> path."""
    paths = {}
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
        paths[name] = path
    return paths
