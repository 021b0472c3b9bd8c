"""Generate small, low-cardinality tables with frequent ties, duplicates and boundary cases.

All text here, including the corrupted values, is synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from duebook.policy import AS_OF, OPEN_END, TERM_DAYS, VOCABULARIES
from duebook.sources.tables import EXTRACT_HEADERS

_MISSING_VALUES = (None, "", "  ")
_EDGE_CASE_TEXT = (
    '"no", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "#1",
    "商会 😀",
    '"',
)
_BAD_DATES = (
    *(
        "2025-02-29",
        "2026-13-01",
        "2026-1-05",
        "31-APR-2026",
        "01-XXX-2026",
        "13/01/2026",
    ),
    *(
        "20260105",
        "2026-01-05\n",
        "\t2026-01-05",
        "2026-01-05T00",
        "0000-01-01",
        "٢٠٢٦-٠١-٠٥",
    ),
)
_EDGE_CASE_DATES = (
    "2016-03-31",
    "2024-02-29",
    "2023-12-31",
    "2036-04-01",
    "1500-01-01",
)
_AMOUNTS = "100 100.00 +100.004 50 52.50 47.5 105.01 94.99 0 -100 0.005".split()
_EDGE_CASE_AMOUNTS = (
    *("1e2", ".5", "5.", "1,000.00", "$5", "(5)", "NaN", "1 0", "10\n"),
    *("9999999999999.995", "1" + "0" * 45, "-0.005", "0007.125", "-52.5", "1000.04"),
)
_NAMES = (
    *(
        "ASH-BIRCH LLC",
        "ash birch llc",
        "Ash & Birch, LLC",
        "o'dell=sons `co`",
        "ÉLAN (ØST) a/s",
    ),
    *(
        "élan (øst) a/s",
        "商会",
        "...",
        "---",
        "McCoy",
        "4x4 parts",
        'the "best"_co',
        "Unknown",
    ),
)
_RECORDS = (
    "F1,V1,,A1,2026-01-01,2026-02-01,5,USD,Paid",
    " F1 ,V1,,A1,2026-01-01,2026-02-01,5,USD,Unpaid",
    '"F1","V1","","A1","x","y","1,5","say ""hi""","é"',
    'F2,a\\,"b\\",""""," ", ,,,',
    ",,,,,,,,",
)
_BAD_RECORDS = (
    *("", "a,b", "1,2,3,4,5,6,7,8,9,10"),
    *('1,2,3,4,5,6,7,8,"open', '1,2,3,4,5,6,7,a"b,9', '"1" ,,,,,,,,'),
)


class _EdgeCaseGenerator(random.Random):
    def dirty(self, value: str, edge_cases: tuple = ()) -> str | None:
        """Return ``value``, occasionally padded or replaced by a missing value or an edge case."""
        roll = self.random()
        if roll < 0.02:
            return self.choice(_MISSING_VALUES)
        if roll < 0.08 and edge_cases:
            return self.choice(edge_cases)
        return f" {value}  " if roll < 0.15 else value

    def own_id(self, prefix: str, cardinality: int) -> str:
        return self.link(prefix, cardinality) or ""

    def link(self, prefix: str, cardinality: int) -> str | None:
        edge_case_ids = (f"{prefix}é", f"{prefix}😀", f"{prefix}ﬁ", "x")
        return self.dirty(f"{prefix}{self.randrange(cardinality)}", edge_case_ids)

    def label(self, vocabulary: tuple[str, ...]) -> str | None:
        convert_case = self.choice((str, str, str.upper, str.lower))
        return self.dirty(convert_case(self.choice(vocabulary)), _EDGE_CASE_TEXT)

    def day(self, *days_before: int, spread: int = 2) -> str | None:
        day = AS_OF - timedelta(
            self.choice(days_before) + self.randint(-spread, spread)
        )
        if self.random() < 0.03:
            day = date.fromisoformat(self.choice(_EDGE_CASE_DATES))
        dd_mon_yyyy = day.strftime("%d-%b-%Y")
        formatted = self.choice(
            (
                day.isoformat(),
                day.strftime("%m/%d/%Y"),
                dd_mon_yyyy,
                dd_mon_yyyy.upper(),
            )
        )
        return self.dirty(formatted, _BAD_DATES)

    def amount(self) -> str | None:
        return self.dirty(self.choice(_AMOUNTS), _EDGE_CASE_AMOUNTS)

    def currency(self) -> str | None:
        return self.dirty(self.choice(("USD", "USD", "usd", "EUR", "sek")), ("XXX",))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def account(self) -> dict:
        return {
            "account_id": self.own_id("A", 10),
            "account_name": self.dirty("Steel", _EDGE_CASE_TEXT),
            "cost_center": self.dirty(self.choice(("c1", "C1", "C2", "Total"))),
            "department": self.dirty(
                self.choice(("Plant", "plant", "Lab", "Total", "Unknown"))
            ),
        }

    def vendor(self, id_cardinality: int) -> dict:
        name = (
            self.choice(_NAMES) if self.random() < 0.5 else f"firm {self.randrange(99)}"
        )
        return {
            "vendor_id": self.own_id("V", id_cardinality),
            "vendor_name": self.dirty(name, _EDGE_CASE_TEXT),
            "category": self.label(VOCABULARIES["category"][:3]),
            "region": self.label(VOCABULARIES["region"][:3]),
            "payment_terms": self.label(
                (*TERM_DAYS, "NET30", "NET30", "net90", "Unknown")
            ),
            "currency": self.currency(),
            "creation_date": self.day(900, 900, 900, 120),
            "last_update_date": self.day(900, 120, 90, 60),
        }

    def order(self) -> dict:
        po_number = self.randrange(260)
        return {
            "po_id": self.dirty(f"O{po_number}") or "",
            "vendor_id": self.dirty(f"V{po_number % 26}"),
            "po_date": self.day(120, 90),
            "po_amount": self.amount(),
            "currency": self.currency(),
            "goods_receipt_date": self.choice((None, self.day(120, 90), self.day(60))),
            "po_status": self.label(VOCABULARIES["po_status"]),
        }

    def invoice(self, id_cardinality: int) -> dict:
        po_number = self.randrange(260)
        return {
            "invoice_id": self.own_id("I", id_cardinality),
            "vendor_id": self.dirty(f"V{po_number % 26}", ("V1", "V99", "v1")),
            "po_id": self.dirty(f"O{po_number}", _MISSING_VALUES),
            "gl_account_id": self.link("A", 10),
            "invoice_date": self.day(400, 120, 120, 90, spread=4),
            "due_date": self.day(370, 90, 60, 30, 0, spread=1),
            "amount": self.amount(),
            "currency": self.currency(),
            "status": self.label(VOCABULARIES["status"]),
        }

    def payment(self) -> dict:
        return {
            "payment_id": self.own_id("P", 900),
            "invoice_id": self.link("I", 900),
            "payment_date": self.day(380, 120, 90, 60, 46, 35),
            "amount_paid": self.amount(),
            "currency": self.currency(),
            "payment_method": self.label(VOCABULARIES["payment_method"]),
        }

    def legacy_version(self, key: int) -> dict:
        start = AS_OF - timedelta(self.choice((400, 120, 90)) + self.randint(-3, 3))
        return {
            "vendor_key": key,
            "vendor_id": f"V{min(self.randrange(26), self.randrange(26))}",
            "category": "Logistics",
            "payment_terms": "NET30",
            "effective_start_date": start,
            "effective_end_date": self.choice(
                (
                    OPEN_END,
                    *[start + timedelta(days) for days in (-40, -2, -1, 0, 1, 2, 29)],
                )
            ),
            "is_current": self.random() < 0.3,
            "version_number": 1,
        }

    def file_lines(self, file_name: str) -> list[dict]:
        header = EXTRACT_HEADERS["raw_invoices"]
        lines = [self.choice((header,) * 6 + (header.upper(), f"{header} ", "a,b"))]
        lines += self.choices(_RECORDS, k=self.randrange(6))
        lines += self.choices(_BAD_RECORDS, k=self.choice((0, 0, 0, 1, 2)))
        first_line_no = self.randint(-1, 5)
        return [
            {
                "source_file": file_name,
                "line_no": first_line_no + 2 * index,
                "line_text": text,
            }
            for index, text in enumerate(lines)
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the exchange rates."""
    generator = _EdgeCaseGenerator(seed)
    midnight = datetime(2026, 9, 27)
    base_tables = {
        "raw_gl_accounts": [generator.account() for _ in range(14)],
        "raw_vendors": [generator.vendor(20) for _ in range(40)],
        "raw_vendors_update": [generator.vendor(23) for _ in range(40)],
        "raw_vendors_later": [
            generator.vendor(26) | {"extract_no": generator.choice((3, 4, 10))}
            for _ in range(80)
        ],
        "raw_purchase_orders": [generator.order() for _ in range(350)],
        "raw_invoices": [generator.invoice(900) for _ in range(800)],
        "raw_payments": [generator.payment() for _ in range(700)],
        "invoice_feed": [
            generator.invoice(300)
            | {
                "feed_seq": seq,
                "sent_at": midnight + timedelta(hours=generator.randint(-40, 40)),
            }
            for seq in range(-5, 300)
        ],
    }
    return {
        name: generator.with_repeats(rows) for name, rows in base_tables.items()
    } | {
        "legacy_vendor_versions": [
            generator.legacy_version(key) for key in range(-3, 130)
        ],
        "invoice_file_lines": [
            line for n in range(40) for line in generator.file_lines(f"file {n}")
        ],
        "budget_lines": [
            {
                "budget_line_id": line_id,
                "department": department,
                "budget_usd": None if budget is None else Decimal(budget),
            }
            for line_id, (department, budget) in enumerate(
                [
                    ("Plant", 900),
                    (" Plant ", -5),
                    ("Total", 0),
                    ("Idle", None),
                    (None, 7),
                    (" ", 7),
                ]
            )
        ],
    }
