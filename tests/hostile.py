"""Generate small input tables full of edge cases.

All data is synthetic, including the malformed CSV lines and JSON bodies. The data is skewed: one
hot user accounts for about a third of every table.
"""

import datetime
import json
import random
from math import inf, nan

from lapsewatch.schemas import SOURCE_TABLES, FEATURES, TABLES

HOT_USER = "venue"
USERS = [f"user{n}" for n in range(40)] + [
    "",
    " ",
    "User1",
    "user1 ",
    "é",
    "e\u0301",
    "～",
    "😀",
]
EDGE_CASE_DATES = [
    *(
        None,
        0,
        -20170101,
        2017011,
        120170101,
        20170229,
        20170431,
        20171301,
        20170100,
        19000229,
    ),
    *(20160229, 19700101, 10000101, 99991231, 15821010, 2**31 - 1, -(2**31)),
]
EDGE_CASE_COUNTS = [None, -1, 0, 2**31 - 1]
EDGE_CASE_FLOATS = [None, nan, inf, -inf, -0.0, -12.5, 86400.0, 86400.5]
EDGE_CASE_FIELDS = [
    *("", " 1", "1 ", "+7", "-0", "007", "00000000000012", "2147483647", "2147483648"),
    *(
        "-2147483648",
        "9223372036854775808",
        "1.",
        ".5",
        "1.5",
        "1e3",
        "1E+3",
        "1e",
        "NaN",
    ),
    *("1d", "0x1F", "１２", "7\u2028", "7\x85", '"7"', "+", "n/a"),
]
HEADERS = {
    "train": "msno,is_churn",
    "members": "msno,city,bd,gender",
    "transactions": "msno,plan,list_price,paid,renews,date,expiry,is_cancel",
    "user_logs": "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs",
}
START = datetime.datetime(2017, 1, 1)


class _RandomDataGenerator(random.Random):
    def user(self):
        return HOT_USER if self.random() < 1 / 3 else self.choice(USERS)

    def mostly(self, value, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def day(self, offset):
        return self.mostly(
            int(f"{START + datetime.timedelta(offset):%Y%m%d}"), EDGE_CASE_DATES, 0.06
        )

    def moment(self, first_day, hours):
        return START + datetime.timedelta(
            first_day, minutes=30 * self.randrange(2 * hours)
        )

    def label(self):
        return self.user(), self.mostly(int(self.random() < 0.35), [None, 2, -1])

    def member(self):
        city = self.mostly(self.randint(1, 3), [None, -5])
        age = self.mostly(self.randint(15, 60), [None, 4, 5, 100, 101, -7], 0.3)
        gender = self.mostly(
            self.choice(["male", "female"]), [None, "", "Male", "male "], 0.3
        )
        return self.user(), city, age, gender

    def transaction(self):
        user = self.mostly(self.user(), [None], 0.03)
        offset = self.randint(-250, 85)
        plan_days = self.choice([0, 7, 30, 30, 90])
        amount_paid = self.mostly(
            self.choice([99.0, 149.0]), EDGE_CASE_FLOATS, 0.03 * (user != HOT_USER)
        )
        return (
            *(
                user,
                self.mostly(plan_days, EDGE_CASE_COUNTS),
                self.mostly(149.0, EDGE_CASE_FLOATS),
                amount_paid,
            ),
            *(
                self.choice([0, 1, 1, None, 3]),
                self.day(offset),
                self.day(offset + plan_days),
            ),
            self.mostly(0, [1, 1, None, 2], 0.2),
        )

    def log(self):
        user = self.mostly(self.user(), [None], 0.03)
        counts = [
            self.mostly(self.randint(0, 9), EDGE_CASE_COUNTS, 0.03) for _ in range(6)
        ]
        seconds = self.mostly(
            self.randint(0, 9000) / 8, EDGE_CASE_FLOATS, 0.02 * (user != HOT_USER)
        )
        return user, self.day(self.randint(-100, 95)), *counts, seconds

    def play(self, play_id):
        play_duration = self.choice(
            [0, 249, 250, 499, 500, 750, 984, 985, 1000, 2**31 - 1, -1, None]
        )
        played_at = self.mostly(
            self.moment(85, 200), [None, datetime.datetime(1970, 1, 1)]
        )
        return (
            *(
                play_id,
                self.mostly(self.user(), [None]),
                self.mostly(self.randint(1, 6), [None]),
            ),
            *(
                played_at,
                self.moment(95, 48),
                play_duration,
                self.mostly(1000, [None, 0, -3, 2**31 - 1]),
            ),
        )

    def request(self, request_id):
        edge_cases = [
            None,
            None,
            "7",
            "x",
            1.5,
            30.0,
            True,
            [1],
            {"is_male": 1},
            "",
            "true",
            2**63,
        ]
        features = {
            name: self.mostly(self.randint(0, 60), edge_cases, 0.04)
            for name in FEATURES
        }
        body = json.dumps(
            {name: v for name, v in features.items() if self.random() > 0.02}
        )
        invalid_bodies = [
            None,
            "",
            body[:-9],
            f"[{body}]",
            body + "x",
            body[:-1] + ",}",
            "null",
            "{}",
        ]
        # The time range spans the start of US daylight saving time, when clocks skip an hour.
        return request_id, self.moment(69, 60), self.mostly(body, invalid_bodies, 0.15)

    def score(self, score_id):
        run_id = self.choice(["a", "a", "B", "é"])
        user = self.mostly(self.user(), [None], 0.03)
        score = self.randint(0, 10) / 10 if run_id == "B" else self.random()
        return (
            score_id,
            run_id,
            user,
            self.moment(0, 72),
            self.mostly(score, [*EDGE_CASE_FLOATS, 0.5, 1.0]),
        )

    def run(self, run_no):
        return (
            *(f"run{run_no}", self.choice(["churn", "Churn", "other"])),
            self.choice(["local", "cluster", "Local", None]),
            *(self.mostly("FINISHED", ["FAILED", "finished"], 0.3), self.moment(0, 1)),
            self.mostly(self.choice([0.7, 0.8]), [None, nan, 1.5], 0.3),
            self.mostly("path", [None]),
        )

    def trial(self, trial_id):
        hyperparams = (
            self.choice([100, 300]),
            self.choice([5, 7]),
            self.choice([0.1, 0.05]),
            1.0,
        )
        auc = self.mostly(self.choice([0.1, 0.7]), [None, nan, -0.1])
        run_id = f"run{self.randrange(6)}"
        fold = self.randrange(2)
        return trial_id, run_id, *hyperparams, fold, auc, self.moment(0, 1)

    def csv_line(self, row):
        fields = ["" if value is None else str(value) for value in row]
        fields = [self.mostly(field, EDGE_CASE_FIELDS, 0.03) for field in fields]
        return ",".join(
            self.mostly(fields, [fields[1:], [*fields, ""], [""], [" "]], 0.08)
        )

    def csv_text(self, table, lines):
        header = self.mostly(
            HEADERS[table], ["\ufeff" + HEADERS[table], "", "\ufeff", "a,a"], 0.3
        )
        newline = self.choice(["\n", "\r\n", "\r"])
        return self.mostly(
            newline.join([header, *lines]) + self.choice([newline, ""]),
            ["", header],
            0.15,
        )

    def dataset_files(self):
        row_factories = dict(
            zip(HEADERS, (self.label, self.member, self.transaction, self.log))
        )
        line_pool = {
            table: [self.csv_line(make_row()) for _ in range(70)]
            for table, make_row in row_factories.items()
        }
        current_files, rows = {"notes": ("Train", "a,b\n1,2\n")}, []
        for version in (2, 3, 7):
            for path in self.sample(sorted(current_files), len(current_files) // 3):
                removed_file = current_files.pop(path)
                if self.random() < 0.6:
                    current_files[f"{path} (é😀)"] = removed_file
            for table in HEADERS:
                for file_no in self.sample(range(6), 3):
                    text = self.csv_text(table, self.choices(line_pool[table], k=20))
                    current_files[f"{table}/{file_no}"] = table, text
            rows += [
                (version, table, path, text)
                for path, (table, text) in current_files.items()
            ]
        return [(file_id, *row) for file_id, row in enumerate(rows)]

    def named_lines(self, table, make_row):
        """Return a header and matching data lines, with an extra column and shuffled columns."""
        column_names = [
            *(name.removeprefix("log_") for name in TABLES[table].names),
            "note",
        ]
        column_order = self.sample(range(len(column_names)), len(column_names))
        header = ",".join(column_names[i] for i in column_order)
        rows = ((*make_row(), self.choice(['"a, b"', '""', "c"])) for _ in range(60))
        lines = (self.csv_line(row[i] for i in column_order) for row in rows)
        return [self.choice([header, "\ufeff" + header.upper()]), *lines]

    def raw_csv_blocks(self):
        row_factories = (self.label, self.member, self.transaction, self.log)
        files = {"_notes.txt": ["the same"], "old/.notes.txt": ["the same"]}
        for (folder, table), make_row in zip(SOURCE_TABLES.items(), row_factories):
            files |= {
                f"{folder}/{name}.csv": self.named_lines(table, make_row)
                for name in "aé"
            }
        blocks = [
            (
                path,
                3 * start,
                self.choice(["\n", "\r\n"]).join(lines[start : start + 7]),
            )
            for path, lines in files.items()
            for start in range(0, len(lines), 7)
        ]
        return [
            (block_id, *block)
            for block_id, block in enumerate(self.sample(blocks, len(blocks)))
        ]

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table. The output is deterministic for a given seed."""
    generator = _RandomDataGenerator(seed)
    return {
        "train_labels": generator.with_copies([generator.label() for _ in range(110)]),
        "members": generator.with_copies([generator.member() for _ in range(90)]),
        "user_transactions": generator.with_copies(
            [generator.transaction() for _ in range(500)]
        ),
        "user_logs": generator.with_copies([generator.log() for _ in range(1200)]),
        "play_events": generator.with_copies([generator.play(n) for n in range(600)]),
        "score_requests": generator.with_copies(
            [generator.request(n) for n in range(300)]
        ),
        "score_log": [generator.score(n) for n in range(500)],
        "dataset_files": generator.dataset_files(),
        "model_runs": [generator.run(n) for n in range(30)],
        "cv_trials": [generator.trial(n) for n in range(200)],
        "raw_csv_blocks": generator.raw_csv_blocks(),
    }
