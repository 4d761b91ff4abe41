"""Generate random input tables for tests. All values and data quality issues are synthetic.

Values have low cardinality, so key collisions, duplicates and nulls are far more common than in
real data. The new side is derived from the old side by applying random mutations.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate

from tests.helpers import (
    create_data_dir,
    make_line_rows,
    make_fixed_width_record,
    make_hot_record,
    read_table_rows,
)
from twinledger.sources.schemas import (
    PARTICIPANT_AMOUNTS,
    TICKET_AMOUNTS,
    TICKET_MEASURES,
)

# Daylight saving time starts at midnight on 10 March in the test time zone.
DATES = [date(2024, 3, 7) + timedelta(days) for days in range(9)]
MARKETS = ["XA", "XB"]
PERIODS = ["20240301", "20240302", "20240303"]
AIRLINE_CODES = ["101", "101", "202", "101 ", " 101", "303"]
AGENT_CODES = ["00000001", "00000002", "00000001 ", "00000003"]
DOCUMENT_NUMBERS = [f"{number:010d}" for number in range(1, 13)]
TRANSACTION_CODES = ["TKTT", "TKTT", "CANX", "RFND"]


class Maker(random.Random):
    """Generate synthetic rows for the input tables from a single seed."""

    def pick(self, values, null=0.06):
        return None if self.random() < null else self.choice(values)

    def money(self):
        return self.pick(
            [Decimal(cents).scaleb(-2) for cents in (0, 1, 250, -250, 1999)], null=0.15
        )

    def moment(self, null=0.06):
        day = self.pick(DATES, null)
        return day and datetime(
            day.year,
            day.month,
            day.day,
            self.choice([0, 0, 3, 23]),
            self.choice([0, 30]),
        )

    def cents(self, width):
        valid_amounts = [f"{value:0{width}d}" for value in (0, 0, 100, 100, 250, -100)]
        return self.choice(
            [
                *valid_amounts,
                *valid_amounts,
                "+" + "1" * (width - 1),
                " 12".ljust(width),
                "1.5".zfill(width),
            ]
        )

    def changed(self, items, mutate):
        """Return a copy of the items with random deletions, duplicates, updates, insertions and swaps."""
        result = []
        for item in items:
            sample = self.random()
            result += (
                []
                if sample < 0.04
                else (
                    [item, item]
                    if sample < 0.07
                    else [mutate(item)] if sample < 0.2 else [item]
                )
            )
            if sample > 0.96:
                result.append(mutate(self.choice(items)))
            elif sample > 0.92:
                result[-2:] = result[-2:][::-1]
        return result

    def hot(self, record_type):
        document = self.choice(["101", "202"]) + self.choice(
            [*DOCUMENT_NUMBERS, " " * 10, "BOT93     "]
        )
        currency = (133, self.choice(["QAK2", "QAK2", "QBK2", ""]))
        fields_by_type = {
            "BFH01": [(17, self.choice(["ALL", "101"]))],
            "BOH03": [(14, self.choice([*AGENT_CODES, "     7  "]))],
            "BKT06": [
                (25, self.choice(["101", "202", "3  "])),
                (28, self.choice(["", "AB1", "AB12"])),
                (65, "ORBX"),
            ],
            "BKS24": [
                (14, self.choice(["240229", "230229", "24 3 1"])),
                (26, document),
                (72, self.choice(TRANSACTION_CODES)),
            ],
            "BKS30": [
                (71, self.cents(11)),
                (90, self.cents(11)),
                (120, self.cents(11)),
                currency,
            ],
            "BKS39": [
                (44, self.choice(["      ", "STD   ", "OTHER "])),
                (93, self.cents(11)),
                currency,
            ],
            "BKS45": [(26, self.choice([document, ""]))],
            "BKS46": [(41, document)],
            "BAR65": [
                (41, self.choice(["ÅSE/ZOË", "ASE/ZOE", '😀 "Q", R'])),
                (126, "ADT"),
            ],
            "BKP84": [
                (26, self.choice(["CA", "CCVI"])),
                (36, self.cents(11)),
                (98, self.cents(11)),
                currency,
            ],
            "BOT93": [(88, self.choice(TRANSACTION_CODES))],
            "BOT94": [
                (28, self.cents(15)),
                (43, self.cents(15)),
                (58, self.cents(15)),
                currency,
            ],
        }
        record = make_hot_record(
            record_type,
            *fields_by_type.get(record_type, [(41, self.choice("XY"))]),
            number=self.randrange(1, 4),
        )
        return (
            record[: self.choice([3, 13, 17, 18, 30])]
            if self.random() < 0.04
            else record
        )

    def hot_file(self, length):
        control_types = [
            "BFH01",
            "BCH02",
            "BOH03",
            "BOH03",
            "BOT93",
            "BOT93",
            "BOT94",
            "BOT94",
            "BCT95",
            "BCT95",
            "BFT99",
        ]
        detail_types = [
            "BKS24",
            "BKS30",
            "BKS30",
            "BKS39",
            "BKS45",
            "BKS46",
            "BKS48",
            "BAR64",
            "BAR65",
            "BKP84",
            "BOT95",
        ]
        record_types = self.choice([["BFH01"], ["BFH01"], ["ZZZ00"]])
        while len(record_types) < length:
            ticket_types = [
                "BKT06",
                "BKS24",
                *self.choices(detail_types, k=self.randrange(6)),
            ]
            record_types += (
                ticket_types
                if self.random() < 0.45
                else [self.choice(control_types)] * self.choice([1, 1, 2])
            )
        return [self.hot(record_type) for record_type in [*record_types, "BFT99"]]

    def csi(self, record_type):
        document = self.choice(
            ["0101" + number for number in DOCUMENT_NUMBERS[:5]] + ["12 4", ""]
        )
        day = self.choice(["240216", "240217"])
        fields_by_type = {
            "CBR": [
                (12, document),
                (26, day),
                (38, self.choice("45")),
                (147, self.cents(11)),
                (158, self.cents(11)),
            ],
            "COR": [(12, document), (26, self.choice(["ZQ9", "XQ9"]))],
            "TBT": [
                (13, self.choice(["M1", " M1", "M/2"])),
                (34, self.cents(8)),
                (42, self.cents(15)),
            ],
            "CBT": [(12, self.choice(["00000001", "0000000x"])), (20, self.cents(15))],
            "CIH": [(12, self.choice(["101  ", "202"]))],
            "CBH": [(55, self.choice(AGENT_CODES))],
        }
        record = make_fixed_width_record(
            (1, f"{record_type}{self.randrange(99):08d}"),
            *fields_by_type.get(record_type, [(15, day), (23, day)]),
        )
        return record_type if self.random() < 0.03 else record

    def csi_file(self, header, length):
        control_types = {
            "TFH": ["TBT", "TBT", "TBT", "TFS", "TFH"],
            "CFH": ["CIH", "CBH", "CBH", "CBT", "CAT", "CIT", "CFT"],
        }
        body_types = [
            *control_types.get(header, []),
            *["CBR", "CBR", "CBR", "COR", "COT", "COA", "COA"] * 2,
            "ZZZ",
        ]
        record_types = [
            self.choice(body_types) if self.random() > 0.01 else "CFH"
            for _ in range(length)
        ]
        return [self.csi(record_type) for record_type in [header, *record_types]]

    def lines(self, file_name, side, records):
        texts = [
            self.choice(["", "", "", " ", "\t"])
            + text
            + self.choice(["", "   ", " \r"])
            for text in records
        ]
        texts.insert(self.randrange(len(texts) + 1), " \f")
        line_numbers = accumulate(self.choice([1, 1, 1, 2, 40]) for _ in texts)
        return [
            {**row, "line_no": line_no - 20}
            for row, line_no in zip(
                make_line_rows(file_name, side, texts), line_numbers
            )
        ]

    def both_sides(self, files, mutate):
        return [
            row
            for name, records in files.items()
            for row in self.lines(name, "old", records)
            + self.lines(name, "new", self.changed(records, mutate))
        ]

    def hot_lines(self):
        files = {f"H{i}": self.hot_file(self.choice([5, 20, 150])) for i in range(14)}
        files["H0"] += ["APPENDIX", *self.hot_file(10)]
        files["H1"] += [
            self.hot(record_type)
            for record_type in [
                "BCH02",
                *self.choices(["BKS30", "BKS24", "BAR64"], k=110),
            ]
        ]
        files |= {"BLANK": [], "REJECTS": ["ZZZ banner"]}
        rows = self.both_sides(
            files, lambda record: self.hot(record[:3] + record[11:13])
        )
        renamed_file = self.hot_file(40)
        rows += self.lines("WAS", "old", renamed_file) + self.lines(
            "NOW", "new", renamed_file[4:]
        )
        return rows + self.lines("X", "new", [])

    def csi_lines(self):
        names = "cXA_101 QV00001 QV000001 QV01ABCD0001 QV01ABCD0003 QV01ABCD00001 Q c QA QB".split()
        files = {
            name: self.csi_file(["CFH", "TFH"][i % 3 == 2], [10, 120][i % 2])
            for i, name in enumerate(names)
        }
        files["LONG"] = [
            self.csi(record_type)
            for record_type in [
                "CFH",
                "CBR",
                *self.choices(["COA", "COT"], k=80),
                *["COT"] * 3,
            ]
        ]
        files |= {"BLANK": [], "OTHER": self.csi_file("ZZZ", 5)}
        rows = self.both_sides(files, lambda record: self.csi(record[:3]))
        for name, side, header in [
            ("MIXED", "old", "TFH"),
            ("MIXED", "new", "CFH"),
            ("HALF", "old", "ZZZ"),
            ("HALF", "new", "CFH"),
            ("GONE", "old", "TFH"),
        ]:
            rows += self.lines(name, side, self.csi_file(header, 20))
        return rows

    def catalog(self, hot_lines, csi_lines):
        lines_by_group = {"HOT": hot_lines, "CSI": csi_lines}
        locations = ["/data/outbound/Europe/XA/"] * 6 + [
            "/data/outbound//AsiaPacific/XA/",
            "/elsewhere/",
        ]
        return [
            {
                "distributed_name": name,
                "location": self.pick(locations),
                "bsp_code": self.pick(MARKETS),
                "parti_code": self.pick(["QV", "QV", "QM"]),
                "output_group": group,
                "status": self.pick(["COMPLETED"] * 9 + ["FAILED"]),
                "file_size": self.pick([1] * 9 + [0]),
                "create_date": self.moment(),
            }
            for group, lines in lines_by_group.items()
            for name in [
                *sorted({row["file_name"] for row in lines}),
                "ABSENT",
                "a.txt.1",
                "MIAGTXNASD",
                None,
            ]
            * 4
        ]

    def setup(self):
        rows_by_table = {
            "billperiod": [
                {
                    "bsp_code": market,
                    "bill_period": period,
                    "start_date": start,
                    "end_date": end,
                }
                for market in [*MARKETS, None]
                for period, start, end in [
                    (PERIODS[0], DATES[0], DATES[3]),
                    (PERIODS[1], DATES[3], DATES[5]),
                    (PERIODS[2], DATES[7], DATES[8]),
                    (PERIODS[2], DATES[6], None),
                    (None, DATES[0], DATES[8]),
                    ("20240309", DATES[6], DATES[5]),
                ]
            ],
            "parti_typ": [
                {"parti_type": parti_type, "process_type": process_type}
                for parti_type, process_type in [
                    ("A", "AGENT"),
                    ("A", "PSEUDO AGENT"),
                    ("L", "AIRLINE"),
                    ("A", "PSEUDO AIRLINE"),
                ]
            ],
            "pca": [
                {"pca_seq": pca_seq, "pca_code": code, "bsp_code": market}
                for pca_seq, code in enumerate(["QV", "QM"])
                for market in MARKETS
            ],
            "pca_fmt": [
                {
                    "pca_seq": pca_seq,
                    "glbpca_fmt_seq": fmt_seq,
                    "effective_from": start,
                    "effective_to": end,
                }
                for pca_seq, fmt_seq, start, end in [
                    (0, 1, DATES[0], None),
                    (0, 1, DATES[1], DATES[2]),
                    (1, 1, None, None),
                    (1, 1, DATES[2], DATES[4]),
                    (1, 2, DATES[0], None),
                ]
            ],
            "glbpca_fmt": [
                {"glbpca_fmt_seq": 1, "file_format": "CSI"},
                {"glbpca_fmt_seq": 2, "file_format": "HOT"},
            ],
            "inputchannel": [
                {
                    "bsp_code": "XA",
                    "channel_code": "FTP",
                    "next_scan_time": self.moment(0),
                }
            ],
        }
        return [
            {"source_table": table, **row}
            for table, rows in rows_by_table.items()
            for row in rows * 2
        ]

    def loads(self):
        return [
            {
                "inputfile_log_seq": seq,
                "side": side,
                "bsp_code": self.pick(MARKETS),
                "orig_filename": self.pick([f"F{seq % 9}"]),
                "file_type": self.pick(["RET"] * 9 + ["OTHER"]),
                "file_status": self.pick(
                    ["COMPLETE"] * 20 + ["REJECTED", "FAILED", "UNLOADED"], null=0.08
                ),
                "bill_period": self.pick([PERIODS[0]] * 7 + PERIODS),
                "start_datetime": self.moment(null=0.15),
            }
            for side in ("old", "new")
            for seq in range(16)
        ]

    def tickets(self):
        values_by_column = {
            "inputfile_log_seq": range(17),
            "bsp_code": MARKETS,
            "trnn": ["1"],
            "doc_num": [*DOCUMENT_NUMBERS, "0000000001 "],
            "trnc": TRANSACTION_CODES,
            "sequence": [1],
            "sysprovider_code": ["VELA", "NIMB"],
            "air_code": AIRLINE_CODES,
            "agent_code": AGENT_CODES,
            "curr_code": ["QAK", "QBK"],
            "daily_hot_date": DATES[:2],
            "nrid": ["NR", None],
            "nr_method": ["0", "1", None],
            "reject_flag": "NNY",
            "int_dom": "ID",
            "esac": ["E", "E ", " "],
            "cotp1": ["STD", "STD "],
            "carf": ["A", "B"],
            "sptp": ["S", "S "],
            "review_reason": ["TAX", "RATE", None],
        }

        def generate_ticket():
            amounts = {
                name: self.money() for name in (*TICKET_AMOUNTS, *TICKET_MEASURES)
            }
            return {
                name: self.pick(values, null=0.03)
                for name, values in values_by_column.items()
            } | amounts

        def mutate_ticket(ticket):
            return ticket | dict(self.sample(list(generate_ticket().items()), 8))

        old_tickets = [generate_ticket() for _ in range(300)]
        rows = [
            {**ticket, "side": side, "trans_seq": seq}
            for side, tickets in (
                ("old", old_tickets),
                ("new", self.changed(old_tickets, mutate_ticket)),
            )
            for seq, ticket in enumerate(tickets)
        ]
        return rows + self.choices(rows, k=80)

    def postings(self):
        values_by_column = {
            "bsp_code": MARKETS,
            "bill_period": PERIODS,
            "billcateg_code": "B",
            "int_dom": "I",
            "curr_code": ["QAK", "QBK"],
            "air_code": AIRLINE_CODES,
            "agent_code": AGENT_CODES,
            "parti_type": "ALX",
            "code": AIRLINE_CODES,
            "trnc": ["TKTT"],
            "rpsi": ["VELA"],
            "form_code": "1",
        }
        count_columns = [
            f"{name}_count"
            for name in (
                "scu_issued",
                "std_issued",
                "scu_cancelled",
                "std_cancelled",
                "cccf_tc",
            )
        ]

        def generate_posting():
            return (
                {
                    name: self.pick(values, null=0.02)
                    for name, values in values_by_column.items()
                }
                | {
                    name: self.money()
                    for name in (
                        "billed_amount",
                        "settl_total",
                        "total",
                        *PARTICIPANT_AMOUNTS,
                    )
                }
                | {name: self.pick([0, 1, 2], null=0.4) for name in count_columns}
            )

        tables = [
            "settle_summary",
            "settle_detail",
            "remit_summary",
            "air_statis",
            "parti_summary",
        ]
        old_rows = [
            {**generate_posting(), "source_table": table} for table in tables * 150
        ]
        new_rows = self.changed(
            old_rows,
            lambda row: row | dict(self.sample(list(generate_posting().items()), 4)),
        )
        return [
            {**row, "side": side}
            for side, rows in (("old", old_rows), ("new", new_rows))
            for row in rows
        ]

    def jobs(self):
        def generate_job(seq):
            start = self.moment()
            is_finished = start and start.date() not in (DATES[3], DATES[8])
            statuses = (
                ["COMPLETED", "FAILED"]
                if is_finished
                else ["SCHEDULED"] * 3 + ["RUNNING", None]
            )
            return {
                "job_seq": seq,
                "bsp_code": self.pick(MARKETS),
                "job_name": self.pick(["A", "B", "GL-ASBSCONT"]),
                "job_type": self.pick(["REPORT", "PROCESS_NET_FARE"]),
                "frequency_type": self.pick(["DAILY", "DAILY", "AD_HOC"]),
                "job_status": self.choice(statuses),
                "quartz_reseted": self.pick("01"),
                "expected_starttime": start,
            }

        return [generate_job(seq) for seq in range(120)]

    def status_changes(self):
        entity_specs = {
            "job_seq": (range(130), ["RUNNING", "COMPLETED", "FAILED"]),
            "inputfile_log_seq": (
                range(18),
                ["LOADING", "COMPLETE", "REJECTED", "FAILED", "UNLOADED"],
            ),
        }
        rows = [
            {
                "change_seq": seq,
                key_column: self.pick(entity_specs[key_column][0]),
                "status": self.pick(entity_specs[key_column][1]),
                "changed_at": self.moment(null=0.2),
                "received_at": self.moment(null=0),
            }
            for seq, key_column in enumerate(
                self.choices(list(entity_specs), [6, 1], k=350)
            )
        ]
        return rows + self.choices(rows, k=40)


def build_messy_tables(output_dir, layouts_from, seed=1):
    """Write all input tables to ``output_dir`` and return its path."""
    generator = Maker(seed)
    hot_lines = generator.hot_lines()
    csi_lines = generator.csi_lines()
    return create_data_dir(
        output_dir,
        layout_files=read_table_rows(layouts_from, "layout_files"),
        hot_lines=hot_lines,
        csi_lines=csi_lines,
        opr_report_log=generator.catalog(hot_lines, csi_lines),
        ref_setup=generator.setup(),
        opr_inputfile_log=generator.loads(),
        bsd_ticket=generator.tickets(),
        sta_billing=generator.postings(),
        opr_job=generator.jobs(),
        opr_status_change=generator.status_changes(),
        ref_agent=[
            {"agent_seq": seq, "ins_cal_method": generator.pick("MA", 0.3)}
            for seq in range(5)
        ],
        ref_instrustfund_agt=[
            {"fund_agt_seq": seq, "agent_seq": generator.pick(range(7), 0.2)}
            for seq in range(12)
        ],
    )
