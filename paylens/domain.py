"""Domain constants of the compensation study.

Operators take these as overridable defaults; the values must stay as they are
for results to match the published study.
"""

from __future__ import annotations

# Normalised posting title -> national occupation code of the wage benchmark.
TITLE_TO_OCC: dict[str, str] = {
    "Data Scientist": "15-2051",
    "Senior Data Scientist": "15-2051",
    "Machine Learning Engineer": "15-2051",
    "Data Engineer": "15-1243",
    "Senior Data Engineer": "15-1243",
    "Data Analyst": "15-2031",
    "Senior Data Analyst": "15-2031",
    "Software Engineer": "15-1252",
    "Cloud Engineer": "15-1299",
    "Business Analyst": "13-1111",
}

# Wage columns of the benchmark sheet, read as numbers.
WAGE_COLUMNS: tuple[str, ...] = ("A_MEAN", "A_MEDIAN", "A_PCT10", "A_PCT25", "A_PCT75", "A_PCT90")

# Survey developer role -> normalised posting title, for comparing the two sources.
ROLE_TO_TITLE: dict[str, str] = {
    "Developer, full-stack": "Software Engineer",
    "Developer, back-end": "Software Engineer",
    "Developer, front-end": "Software Engineer",
    "Data scientist": "Data Scientist",
    "Data engineer": "Data Engineer",
    "AI/ML engineer": "Machine Learning Engineer",
    "DevOps engineer or professional": "Cloud Engineer",
    "Data or business analyst": "Data Analyst",
}

# USD pay bands, right-closed: (lower, upper] with their labels, in order.
PAY_BAND_EDGES: tuple[float, ...] = (0, 50000, 100000, 150000, 200000, 400001)
PAY_BAND_LABELS: tuple[str, ...] = ("<$50K", "$50-100K", "$100-150K", "$150-200K", ">$200K")

# Skill catalogues of the survey skill explorer: category -> (survey column, skills).
SKILL_CATALOGUES: dict[str, tuple[str, tuple[str, ...]]] = {
    "Languages": (
        "LanguageHaveWorkedWith",
        (
            "JavaScript", "HTML/CSS", "SQL", "Python", "Bash/Shell (all shells)", "TypeScript", "C#",
            "Java", "PowerShell", "C++", "Go", "C", "PHP", "Rust", "Kotlin",
        ),
    ),
    "Databases": (
        "DatabaseHaveWorkedWith",
        (
            "PostgreSQL", "MySQL", "SQLite", "Microsoft SQL Server", "Redis", "MongoDB", "MariaDB",
            "Elasticsearch", "Dynamodb", "Oracle",
        ),
    ),
    "Frameworks": (
        "WebframeHaveWorkedWith",
        (
            "Node.js", "React", "jQuery", "ASP.NET Core", "Angular", "Next.js", "Vue.js", "Express",
            "Spring Boot", "ASP.NET",
        ),
    ),
}

# Seniority levels in test order.
SENIORITY_LEVELS: tuple[str, ...] = ("Junior", "Mid", "Senior")

# Company sizes of the salary history and their wide-table column names.
COMPANY_SIZE_COLUMNS: dict[str, str] = {"S": "small", "M": "medium", "L": "large"}

# Thresholds of the study.
IQR_K = 1.5
COUNTRY_MIN_POSTINGS = 50
SURVEY_PAY_MIN, SURVEY_PAY_MAX = 10000.0, 400000.0
LOW_SAMPLE = 30
POSTING_MEDIAN_MIN = 10
