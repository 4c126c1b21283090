"""Source table builders for the tests. All names, emails and locations are synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmart.sources.landing import SOURCE_COLUMNS, landed_name

RowsByTable = Mapping[str, Sequence[dict]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULTS = {
    "lookup": {},
    "address": {"address": "1 Main Street", "city_id": 1},
    "actor": {"first_name": "Ada", "last_name": "Actor"},
    "film": {
        "title": "Film",
        "language_id": 1,
        "rental_duration": 3,
        "rental_rate": "2.99",
        "replacement_cost": "20",
    },
    "film_category": {"category_id": 1},
    "film_actor": {"actor_id": 1},
    "store": {"address_id": 1},
    "staff": {"first_name": "Sam", "last_name": "Staff", "store_id": 1, "active": True},
    "customer": {
        "first_name": "Cy",
        "last_name": "Customer",
        "address_id": 1,
        "active": True,
        "create_date": "2005-01-01",
    },
    "inventory": {"film_id": 1, "store_id": 1},
    "rental": {
        "rental_date": "2005-05-24 23:00",
        "customer_id": 1,
        "staff_id": 1,
        "inventory_id": 1,
    },
    "payment": {
        "payment_date": "2005-05-24 23:00",
        "customer_id": 1,
        "staff_id": 1,
        "rental_id": 1,
        "amount": "2.99",
    },
}


def make_row(table: str, first: int, **values: object) -> dict:
    """Build a source row from defaults and ``values``, with ``first`` in its first column. Timestamps and decimals may be strings."""
    columns = SOURCE_COLUMNS[table]
    row = {
        "last_update": "2005-01-01",
        **DEFAULTS[table],
        next(iter(columns)): first,
        **values,
    }
    parsers = {"timestamp_ntz": datetime.fromisoformat, "decimal(18,2)": Decimal}
    return {
        name: (
            parsers[dtype](row[name])
            if dtype in parsers and isinstance(row.get(name), str)
            else row.get(name)
        )
        for name, dtype in columns.items()
    }


def make_lookup_row(
    kind: str, lookup_id: int, name: str, country_id: int | None = None
) -> dict:
    """Build a row of the lookup table."""
    return make_row(
        "lookup", lookup_id, kind=kind, lookup_name=name, country_id=country_id
    )


def write_landing(landing_dir: Path | str, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table and return the landing directory path."""
    for table, rows in tables.items():
        table_dir = Path(landing_dir) / f"{landed_name(table)}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            [
                (name, ARROW_TYPES[dtype])
                for name, dtype in SOURCE_COLUMNS[table].items()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(landing_dir)


def make_minimal_tables(**overrides: Sequence[dict]) -> RowsByTable:
    """Build a valid dataset with one row per entity, all with id 1, and no rentals or payments."""
    lookup_rows = [
        make_lookup_row("country", 1, "Land"),
        make_lookup_row("city", 1, "Town", 1),
        make_lookup_row("language", 1, "Tongue"),
    ]
    tables = {table: [make_row(table, 1)] for table in SOURCE_COLUMNS}
    return {
        **tables,
        "lookup": [*lookup_rows, make_lookup_row("category", 1, "Drama")],
        "rental": [],
        "payment": [],
        **overrides,
    }


def make_empty_tables() -> RowsByTable:
    """Return every source table with no rows."""
    return {table: [] for table in SOURCE_COLUMNS}


class DirtySkewedDataset:
    """A small dataset with every data quality issue the source allows and a third of the rows on one hot key."""

    EDGE_TIMES = (
        "2004-12-31 23:59:59.999999",
        "2005-01-01 00:00:00",
        "2007-03-11 02:30:00",
        "2007-11-04 01:30:00",
        "2008-01-01 00:00:00",
        "2008-02-29 12:00:00",
        "2009-12-01 00:00:00",
        "2009-12-31 23:59:59.999999",
        "2010-01-01 00:00:00",
        "2010-12-28 00:00:00.000001",
        "2010-12-31 23:59:59.999999",
        "2011-01-01 00:00:00",
        "1999-07-04 10:00:00",
        "2031-01-20 08:00:00",
    )
    NAMES = (
        "Ann",
        "ann",
        "Ann ",
        "Émile",
        "Zoë",
        "",
        "O'Neil",
        "ﬀ",
        "𝒜da",
        "Long" * 12,
    )
    EMAILS = (
        None,
        "",
        "none",
        "a@b.c",
        "two@@at.example",
        "gap @x.example",
        "end@x.example\n",
        "é@x.example",
    )
    AMOUNTS = (
        None,
        "0.00",
        "-1.50",
        "0.01",
        "0.99",
        "2.99",
        "2.99",
        "4.99",
        "4.99",
        "999.99",
        "1000.00",
        "-1200.00",
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        sizes = {
            "address": 90,
            "actor": 25,
            "film": 30,
            "store": 6,
            "staff": 9,
            "customer": 40,
            "inventory": 70,
        }
        self.ids = {
            table: self._new_ids(size)
            for table, size in {**sizes, "rental": 700, "payment": 800}.items()
        }

    def tables(self) -> RowsByTable:
        """Generate all twelve tables, each with its rows in random order."""
        tables = {
            table: list(getattr(self, f"_{table}_rows")()) for table in SOURCE_COLUMNS
        }
        for table in ("film_category", "film_actor", "customer", "rental", "payment"):
            tables[table] += self.random.choices(
                tables[table], k=len(tables[table]) // 8
            )
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def _new_ids(self, count: int) -> list[int]:
        edge_case_ids = [0, -1, -(2**40), 2**31, 2**53 + 1, 2**53 + 2, 2**62]
        return self.random.sample([*range(1, count + 1), *edge_case_ids], count)

    def _pick(self, *options: object):
        return self.random.choice(options)

    def _reference(self, table: str) -> int:
        """Return a foreign key: the hot key, an orphan key, or any id but the last, which stays unreferenced."""
        random_value = self.random.random()
        if random_value < 0.05:
            return self._pick(777_777, -777_777)
        return (
            self.ids[table][0]
            if random_value < 0.38
            else self.random.choice(self.ids[table][:-1])
        )

    def _time(self) -> datetime:
        if self.random.random() < 0.15:
            return datetime.fromisoformat(self._pick(*self.EDGE_TIMES))
        return datetime(2005, 1, 1) + timedelta(days=self.random.random() * 2191)

    def _update_times(self, count: int) -> list[datetime]:
        timestamps = {self._time() for _ in range(count)}
        return sorted(
            timestamps
            | {
                ts + timedelta(seconds=1)
                for ts in sorted(timestamps)
                if self.random.random() < 0.3
            }
        )

    def _email(self) -> str | None:
        valid_email = f"user{self.random.randrange(300)}@mail.example"
        return self._pick(
            valid_email,
            valid_email,
            valid_email.upper(),
            f" {valid_email} ",
            self._pick(*self.EMAILS),
        )

    def _person(self) -> dict:
        first_name, last_name = self.random.choices(self.NAMES, k=2)
        return {
            "first_name": first_name,
            "last_name": last_name,
            "last_update": self._time(),
        }

    def _lookup_rows(self):
        for lookup_id, name in enumerate(["Norland", " norLAND ", "Éire-dun"]):
            yield make_lookup_row("country", lookup_id, name)
        cities = [
            ("Elk", 0),
            ("Elk", 0),
            ("Elk", 1),
            (" éLK-dun  vor", 2),
            ("o'FALLON ", 2),
        ]
        for lookup_id, (name, country_id) in enumerate(
            [*cities, ("Lost", 9), ("Adrift", None)]
        ):
            yield make_lookup_row("city", lookup_id, name, country_id)
        for lookup_id, name in enumerate(
            [" Basic  ", "Basic", "basic", "Tab\t", "Unused"]
        ):
            yield make_lookup_row("language", lookup_id, name)
        for lookup_id, name in enumerate(
            ["Drama", "Action", "Action", "épopée", "Uncategorized", "Unused"], start=-1
        ):
            yield make_lookup_row("category", lookup_id, name)

    def _address_rows(self):
        for address_id in self.ids["address"]:
            yield make_row(
                "address",
                address_id,
                address=self._pick(
                    "1 Elm", "1 Elm", "1 Elm|", "1 ELM", "Long Road " * 6
                ),
                address2=self._pick(None, "", None, "", " ", "|"),
                district=self._pick(None, "", None, "", "A district with a long name"),
                city_id=self._pick(0, 0, 1, 1, 2, 3, 3, 4, 4, 5, 6, 99),
                postal_code=self._pick(None, "", None, "", "12345678901"),
                phone=self._pick(None, ""),
                last_update=self._time(),
            )

    def _actor_rows(self):
        return (
            make_row("actor", actor_id, **self._person())
            for actor_id in self.ids["actor"]
        )

    def _film_rows(self):
        for film_id in self.ids["film"]:
            yield make_row(
                "film",
                film_id,
                title=self._pick(
                    "Remake",
                    "Remake",
                    "remake",
                    "映画",
                    "Epic " * 30,
                    *[f"Film {film_id}"] * 3,
                ),
                description=self._pick(
                    None, "", 'Two\nlines, "quoted"', "word " * 9000
                ),
                release_year=self._pick(None, 1999),
                language_id=self._pick(0, 1, 2, 3, 9),
                original_language_id=self._pick(None, None, 1, 9),
                rental_duration=self.random.randint(3, 7),
                rental_rate=self._pick("0.00", "-1.00", "0.99", "2.99", "100.00"),
                length=self._pick(None, 90),
                replacement_cost=self._pick("9.99", "1000.00"),
                rating=self._pick(None, "", "PG", "pg", "R"),
                last_update=self._time(),
            )

    def _film_category_rows(self):
        for _ in range(50):
            yield make_row(
                "film_category",
                self._reference("film"),
                category_id=self._pick(-1, 0, 1, 2, 3, 99),
            )

    def _film_actor_rows(self):
        return (
            make_row(
                "film_actor", self._reference("film"), actor_id=self._reference("actor")
            )
            for _ in range(110)
        )

    def _store_rows(self):
        for store_id in self.ids["store"]:
            address_id = self.random.choice(self.ids["address"])
            manager_id = self._pick(None, 777_777, *self.ids["staff"][:3])
            yield make_row(
                "store",
                store_id,
                address_id=address_id,
                manager_staff_id=manager_id,
                last_update=self._time(),
            )

    def _staff_rows(self):
        for index, staff_id in enumerate(self.ids["staff"]):
            store_id = 777_777 if index == 2 else self._reference("store")
            yield make_row(
                "staff",
                staff_id,
                **self._person(),
                email=self._email(),
                store_id=store_id,
                active=index != 1,
            )

    def _customer_rows(self):
        for index, customer_id in enumerate(self.ids["customer"]):
            address_ids = self.random.choices([777_777, *self.ids["address"]], k=2)
            emails = [self._email(), self._email()]
            state = {
                "create_date": self._time(),
                "email": emails[0],
                "address_id": address_ids[0],
            }
            for updated_at in self._update_times(
                40 if index == 0 else self.random.randint(1, 4)
            ):
                choices = {
                    "email": emails,
                    "address_id": address_ids,
                    "active": [True, False],
                    "last_name": self.NAMES,
                }
                column = self._pick(*choices)
                state[column] = self._pick(*choices[column])
                yield make_row("customer", customer_id, **state, last_update=updated_at)

    def _inventory_rows(self):
        for index, inventory_id in enumerate(self.ids["inventory"]):
            film_id = self._reference("film") if index else self.ids["film"][0]
            store_id = self._reference("store") if index else self.ids["store"][0]
            yield make_row(
                "inventory",
                inventory_id,
                film_id=film_id,
                store_id=store_id,
                last_update=self._time(),
            )

    def _return_time(self, rented_at: datetime | None) -> datetime | None:
        jitter = self._pick(
            timedelta(),
            timedelta(microseconds=-1),
            timedelta(hours=self.random.random() * 24),
        )
        returned_at = (
            (rented_at or self._time())
            + timedelta(days=self._pick(-2, 0, 1, 3, 4, 5, 6, 8, 9, 40))
            + jitter
        )
        return None if self.random.random() < 0.2 else returned_at

    def _rental_rows(self):
        rented_at = self._time()
        customer_id = self._reference("customer")
        for rental_id in self.ids["rental"]:
            if self.random.random() < 0.3:
                rented_at = self._time()
                customer_id = self._reference("customer")
            state = {"rental_date": rented_at, "customer_id": customer_id}
            state |= {
                f"{table}_id": self._reference(table)
                for table in ("staff", "inventory")
            }
            for updated_at in self._update_times(self._pick(1, 1, 2, 3)):
                if self.random.random() < 0.2:
                    referenced_table = self._pick("customer", "inventory")
                    state |= self._pick(
                        {f"{referenced_table}_id": self._reference(referenced_table)},
                        {"rental_date": self._pick(None, self._time())},
                    )
                returned_at = self._return_time(state["rental_date"])
                yield make_row(
                    "rental",
                    rental_id,
                    **state,
                    return_date=returned_at,
                    last_update=updated_at,
                )

    def _payment_rows(self):
        for payment_id in self.ids["payment"]:
            yield make_row(
                "payment",
                payment_id,
                payment_date=self._time(),
                customer_id=self._reference("customer"),
                staff_id=self._reference("staff"),
                rental_id=(
                    None if self.random.random() < 0.05 else self._reference("rental")
                ),
                amount=self._pick(*self.AMOUNTS),
                last_update=self._time(),
            )
