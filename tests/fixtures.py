"""Small hand-built inputs shaped like the raw line tables.

All names, numbers and texts are made up for the tests.
"""

from __future__ import annotations

STAFF = [
    "1,ADA,CLERK,,05-3月-79,900,,1",
    "2,JIN,CLERK,1,01-7月-81,950,,1",
    "3,JO,CLERK,1,01-7月-81,401,600,2",
    "4,KAI,CLERK,3,01-7月-81,502,0,2",
    "5,jay,CLERK,3,,401,,2",
    "6,LEE,CLERK,4,30-11月-85,,50,3",
    "7,JUNE,CLERK,99,15-1月-90,900,,9",
    "8,MAX,CLERK,,31-12月-78,101,,3",
]

DEPT = ["1,LAB,OSLO", "2,SHOP,LIMA", "3,LAB,LIMA", "4,IDLE,PUNE"]


def line_rows(lines, path="f.csv"):
    return [(path, i + 1, line) for i, line in enumerate(lines)]


def line_frame(spark, lines, path="f.csv"):
    return spark.createDataFrame(line_rows(lines, path), "path string, line_no bigint, line string")


def weather_line(year: str, temperature: str, quality: str = "") -> str:
    """15 filler characters, the year, 68 filler characters, temperature and quality."""
    return "x" * 15 + year + "y" * 68 + temperature + quality
