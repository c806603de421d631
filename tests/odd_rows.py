"""Small tables of edge-case rows. All values, including the corrupted text, are synthetic test data."""

import random
from datetime import date, datetime, timedelta

MISSING_CAFE_VALUES = [None, "ERROR", "unknown  ", "Error ", " ERROR", "", " ", "N/A"]
AMOUNTS = MISSING_CAFE_VALUES + [
    "1",
    "2",
    "2",
    "3",
    "3.00",
    " 4",
    "+2 ",
    "6",
    "1.5",
    "4.5",
    "2.9",
    "5.8",
    "0",
    "-0",
    "-3",
    ".5",
    "5.",
]
AMOUNTS += [
    "30",
    "200",
    "1.999996",
    "2.00001",
    "two",
    "1,5",
    "NaN",
    "Infinity",
    "12d",
    "1e2",
    "３",
    "2\n",
    "\t2",
    ".",
]
ITEMS = (
    MISSING_CAFE_VALUES
    + ["Coffee"] * 8
    + [
        "coffee ",
        "TEA",
        " Tea",
        "Cake",
        "Juice",
        "Salad",
        "Sandwich",
        "Smoothie",
        "Cookie",
    ]
)
ITEMS += [
    "3",
    "1.5 ",
    "2.0",
    "Cofee",
    "Café",
    "CAFÉ",
    "Crème Bun",
    "Creme Bun",
    "抹茶",
    "Tea\t",
    "avgpro",
    "none",
    "x",
]
ITEMS += ["JuORCa"] * 3
PAYMENTS = MISSING_CAFE_VALUES + [
    "Card",
    "Card",
    "CARD ",
    "Cash",
    "cash",
    "CC",
    "Crad",
    "Tap",
]
PLACES = MISSING_CAFE_VALUES + [
    "Table",
    "Table",
    "table ",
    "Kiosk",
    "Yard",
    "Patio",
    'By "the" door, left',
    "Table\xa0",
]
DAYS = (
    MISSING_CAFE_VALUES
    + ["2024-03-01"] * 12
    + ["2024-02-29", " 2024-01-31 ", "2023-12-31", "2024-06-30", "2024-09-08"]
)
DAYS += [
    "2025-01-01",
    "2025-01-09",
    "2023-02-29",
    "2024-13-01",
    "2024-3-1",
    "0000-01-01",
    "2024-03-01\n",
    "31/01/2024",
]
DAYS += [
    "31/02/2024",
    "2024/03/05",
    "20240305",
    "2024-03-05 23:59:59",
    "2024-03-05 24:00:00",
    "2024-03-05T10:00:00",
]
DAYS += ["0001-01-01", "1582-10-10", "9999-12-31"]

ORDER_ITEMS = ["Coffee"] * 6 + [
    "coffee ",
    "Juice",
    "JUICE",
    "Cake",
    "JuORCa",
    "juorca ",
    "SmORSa",
    "Smoothie",
]
ORDER_ITEMS += [
    None,
    "",
    " ",
    'Pie, 6" round',
    "\tTea",
    "抹茶 🙂",
    "back\\slash",
    "two\r\nlines",
    "N/A",
]
ORDER_TOTALS = [2.0, 3.0, 4.0, 4.5, 6.0] * 4 + [
    None,
    0.0,
    -4.5,
    0.1,
    0.2,
    -0.3,
    1.005,
    2500000.75,
]
ORDER_DAYS = [date(2024, 3, 1)] * 5 + [
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 29),
    date(2024, 9, 8),
]
ORDER_DAYS += [
    None,
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 9),
    date(2025, 2, 1),
]

MISSING_POSTING_VALUES = [None, "", "  ", "-1", "-1 ", "Unknown", " unknown"]
TITLES = MISSING_POSTING_VALUES + [
    "Data Analyst (I)",
    "Data Scientist I",
    "Data Scientist I ",
    "SENIOR Analyst, IIoT",
    "Barista",
]
TITLES += [
    "Data Science Manager",
    "Engineer      III – BI",
    "Técnico",
    "VP/Retail",
    "R&D Intern 1 ",
    "100% Analyst",
]
SALARIES = MISSING_POSTING_VALUES + [
    "$90K-$120K (Paygauge est.)",
    "$80K-$100K (paygauge est.)",
    " $87.5k - $130K(Employer est.)",
]
SALARIES += [
    "$50k - $70k",
    "$150K-$90K (est.)",
    "$60K-$95K ( est.)",
    "$70K-$99K )odd( est.)",
    "$66000K-$99000K",
]
SALARIES += [
    "$0K-$9K",
    "Up to $90K",
    "$45-$57 Per Hour (Paygauge est.)",
    "€90K-€99K",
    "$90.K-$99K",
]
DESCRIPTIONS = MISSING_POSTING_VALUES + [
    "Excellent C++, c++11 and R; a a a. Big  data.",
    "Report to the manager",
]
DESCRIPTIONS += [
    "report to the MANAGER ",
    'Python, "AWS" \\ Tableau\r\nBIG DATA,\rspark\n',
    "Café 🙂 .NET asp.net Öl",
]
DESCRIPTIONS += ["A jr role " * 3000 + "hadoop"]
COMPANIES = (
    MISSING_POSTING_VALUES
    + ["Velmor\n4.0"] * 8
    + ["VELMOR 4.0 ", "Velmor 3.5", " Velmor", "Velmor 2020", "Velmor Inc.", "Q7"]
)
COMPANIES += [
    "Velmar",
    "Velmars, LLC",
    "Velmör Ltd\n4.1",
    "Velmo",
    "4.2",
    "\n4.2",
    "Tarn\t-.5",
    "Tarn  3.9",
    "Ösk",
]
LOCATIONS = [
    None,
    "",
    "-1",
    "Velm, QX",
    "Velm, QX",
    "velm, qx ",
    "Velm; QX",
    "Velm QX",
    "Velm,QX",
    " Remote",
    ", QX",
]
LOCATIONS += ["A, Lake County, ZZ", "Ö, 🙂🙂"]
HEADQUARTERS = [
    None,
    "",
    "-1",
    "Velm, QX",
    "Velm, QX",
    "VELM, QX ",
    " Velm, Tarnia",
    "Tarnia",
    ", QX",
    "Velm,",
    "Velm, 1",
]
SIZES = MISSING_POSTING_VALUES + [
    "26 to 100 employees",
    " 26 TO 100 Employees",
    "8000+ employees",
    "many",
    "5+",
]
SIZES += ["1 to 9999999999 employees"]
YEARS = MISSING_POSTING_VALUES + [
    "1999",
    " 2024 ",
    "2025",
    "0000",
    "99",
    "19999",
    "MCMX",
]
SECTORS = MISSING_POSTING_VALUES + [
    "Computing",
    "Computing",
    "computing ",
    "Advisory",
    "Unknown sector",
]
REVENUES = MISSING_POSTING_VALUES + [
    "$2 to $8 million (USD)",
    "$400 million to $1.1 billion (usd)",
    " $12+ Billion (USD)",
    "$ (USD)",
]
REVENUES += [
    "Less than $2 million (USD)",
    "Unknown / Not disclosed",
    "$2 to  $8 million (USD)",
]
COMPETITORS = ["-1"] * 12 + [None, "Velmor, Tarn", "q7,, Unknown ,Ghost", "ÖSK"]


def _add_row_numbers(rows):
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def _make_csv_lines(choice):
    valid_lines = [
        "T1,Tea,2,1.5,3,Card,Table,2024-03-01",
        '"T2","Pie, 6"" round",""," 4",,"""",a\\,\r',
        ",,,,,,,",
    ]
    headers = ["\ufefftransaction_id,b,c,d,e,f,g,h\r", '"TRANSACTION_ID",b,c,d,e,f,g,h']
    headers += ["transaction_id ,b,c,d,e,f,g,h"]
    invalid_lines = [
        "",
        "  \r",
        "\ufeff",
        "\t",
        "a,b",
        "a;b;c;d;e;f;g;h",
        'a,b"x,c,d,e,f,g,h',
        '"a"x,b,c,d,e,f,g,h',
    ]
    invalid_lines += [",,,,,,,,"]
    long_field_line = '"' + 'x""' * 20_000 + '",b,c,d,e,f,g,h'
    files = {
        "mixed.csv": valid_lines + headers + invalid_lines + [long_field_line],
        "empty.csv": [""],
        "Mixed.csv": valid_lines * 3 + ["a,b"],
    }
    files["clean.csv"] = [choice(valid_lines) for _ in range(40)]
    return _add_row_numbers(
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    )


def make_edge_case_tables():
    choice = random.Random(7).choice

    def make_order():
        return (
            choice(ORDER_ITEMS),
            1.5,
            choice([None, 1.0, 2.5, -1.0]),
            choice(ORDER_TOTALS),
            *make_labels(),
            choice(ORDER_DAYS),
        )

    def make_labels():
        return choice(PAYMENTS), choice(PLACES)

    def make_redelivered_row(row):
        return [
            choice([value] * 12 + [None, "ERROR", value and f"{value.upper()} "])
            for value in row
        ]

    def make_timestamp():
        return datetime(2024, 8, 9) + timedelta(
            days=choice([0, 0, 1, 30, 60, 91, 150]), seconds=choice([0, 0, 1, 86_399])
        )

    transaction_ids = (
        MISSING_CAFE_VALUES
        + ["T_hot"] * 100
        + [f"T_{i}" for i in range(250)]
        + ["t_1", "T_1 "]
    )
    sales = [
        (
            choice(transaction_ids),
            choice(ITEMS),
            *map(choice, [AMOUNTS] * 3),
            *make_labels(),
            choice(DAYS),
        )
        for _ in range(700)
    ]
    change_types = ["upsert"] * 4 + ["delete", "UPSERT ", "Delete", "void", "", None]
    order_ids = [None, *[3] * 20, *range(1, 40), *range(9000, 9010)]
    corrections = _add_row_numbers(
        (
            choice(order_ids),
            choice(change_types),
            choice([None, make_timestamp(), make_timestamp()]),
            *make_order(),
        )
        for _ in range(150)
    )

    posting_keys = [
        (choice(TITLES), choice(COMPANIES), choice(LOCATIONS), choice(HEADQUARTERS))
        for _ in range(150)
    ]
    posting_keys += [("Analyst", "Velmor\n4.0", "Velm, QX", "Velm, QX")] * 70
    postings = []
    for title, company, location, headquarters in posting_keys:
        description = choice(DESCRIPTIONS)
        company_attributes = tuple(
            map(
                choice, [SIZES, YEARS, SECTORS, SECTORS, SECTORS, REVENUES, COMPETITORS]
            )
        )
        for title_variant in [title, title and title.upper() + " ", title][
            : choice([1, 1, 2, 3])
        ]:
            postings.append(
                (
                    make_timestamp(),
                    title_variant,
                    choice(SALARIES),
                    description,
                    company,
                    location,
                    headquarters,
                    *company_attributes,
                )
            )
    random.Random(8).shuffle(postings)

    effective_dates = [
        None,
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 3, 2),
        date(2026, 1, 1),
    ]
    mapping_chain = [("item", f"step {i}", f"Step {i + 1} ") for i in range(20)]
    mappings = [
        ("item", "x", "step 0"),
        *mapping_chain,
        ("item", "cofee", "Tea"),
        ("item", "COFEE ", "Coffee"),
    ]
    mappings += [
        ("item", "Cofee", None),
        ("item", "coffee", "Coffee"),
        ("item", "error", "Tea"),
    ]
    mappings += [("Item", "Cake", "Tea")]
    mappings += [
        ("location", "Yard", "Patio"),
        ("location", "Patio", "Garden"),
        ("location", "Garden", "patio"),
    ]
    mappings += [
        ("location", None, "Table"),
        ("location", "", "Kiosk"),
        (None, "Tap", "Card"),
    ]
    mappings += [
        ("payment_method", "CC", "Credit"),
        ("payment_method", "Credit", "Card"),
    ]
    terms = [
        ("C++", "cpp"),
        (" c++ ", "cpp"),
        ("c", "cpp"),
        ("c", "C"),
        ("a a", "a"),
        ("excel", "excel"),
        ("R", "r"),
    ]
    terms += [
        (".net", "net"),
        ("big data", "big"),
        ("ÖL", "oil"),
        ("", "none"),
        (None, "none"),
        ("aws", None),
    ]
    terms += [("hadoop", "big"), ("🙂", "smile")]
    keywords = [
        None,
        "",
        " ",
        "%",
        "_",
        ".*",
        "analyst",
        "ANALYST",
        "data",
        "manager ",
        "É",
        "hadoop",
        "never",
    ]
    fields = ["job_title", "job_description"] * 3 + ["Job_Title", None]
    rules = [
        (
            choice([None, 1, 5, 5, 9]),
            choice(fields),
            choice(keywords),
            choice([None, "A", "B", "c "]),
        )
        for _ in range(60)
    ]
    reviews = [
        (choice(range(400)), choice([None, "analytics", "other", "Other"]))
        for _ in range(250)
    ]
    prices = [
        (
            choice(ITEMS),
            choice(effective_dates),
            choice([None, 0.0, 1.5, 2.0, 3.0, 2.005]),
        )
        for _ in range(70)
    ]
    return {
        "cafe_transactions": sales + sales[:40] + [sales[0]] * 200,
        "cafe_csv_lines": _make_csv_lines(choice),
        "cafe_ledger": [(3 * i, *make_order()) for i in range(1, 500)],
        "cafe_corrections": corrections + corrections[:15],
        "job_postings": _add_row_numbers(postings),
        "posting_reviews": _add_row_numbers(reviews),
        "menu_prices": _add_row_numbers(prices),
        "label_mappings": _add_row_numbers(mappings),
        "skill_terms": _add_row_numbers(terms),
        "keyword_rules": _add_row_numbers(rules),
        "cafe_redelivery": _add_row_numbers(
            (choice([None, "till_1"]), *make_redelivered_row(row))
            for row in sales[::2] + sales[:60]
        ),
    }
