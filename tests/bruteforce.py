"""A plain-Python model of the warehouse, written straight from the job
definitions, used to cross-check the Spark plans on small tables.

It stages each file row by row, merges the days one night at a time into
version lists, and evaluates the four rules and the nightly report by direct
loops.  It is deliberately naive and only for tests.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from cardwarden import schemas

OPEN = schemas.OPEN_END
TS = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")
AMOUNT = re.compile(r"^-?\d{1,8}([.,]\d{1,2})?$")
FILES = {"transactions": r"^transactions_(\d{8})\.txt$", "blacklist": r"^passport_blacklist_(\d{8})\.xlsx$",
         "terminals": r"^terminals_(\d{8})\.xlsx$"}


def rows(path):
    return pq.read_table(path).to_pylist()


def parse_ts(s):
    if s is None or not TS.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S" if len(s) == 19 else "%Y-%m-%d")
    except ValueError:
        return None


def file_date(name, kind):
    m = re.match(FILES[kind], name or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def stage(raw, e: schemas.Entity):
    """(staged {(date, key): payload}, protected {(date, key)})."""
    by_file_key = defaultdict(list)
    for r in raw:
        key = r[e.key]
        bad = key is None or len(key) > e.widths[e.key]
        if not bad and e.date_col:
            v = r[e.date_col]
            bad = (v is None and e.date_required) or (v is not None and parse_ts(v) is None)
        if not bad and e.amount_col:
            v = r[e.amount_col]
            bad = v is not None and not AMOUNT.match(v)
        if not bad:
            bad = any(r[c] is not None and len(r[c]) > w for c, w in e.widths.items() if c != e.key)
        payload = None
        if not bad:
            payload = tuple(
                parse_ts(r[c]) if c == e.date_col else
                (Decimal(r[c].replace(",", ".")).quantize(Decimal("0.01")) if c == e.amount_col and r[c] is not None
                 else r[c])
                for c in e.payload
            )
        by_file_key[(r["file_name"], key)].append(payload)
    staged, protected = {}, set()
    for (fname, key), payloads in by_file_key.items():
        day = file_date(fname, e.file_kind)
        if key is None or day is None:
            continue
        valid = {p for p in payloads if p is not None}
        if len(valid) == 1:
            staged[(day, key)] = valid.pop()
        else:
            protected.add((day, key))
    return staged, protected


def differs(a, b):
    return any(x is not None and y is not None and x != y for x, y in zip(a, b))


def merge(staged, protected, days, snapshot):
    """Day by day: {key: [(payload, deleted_flg, effective_from)]}."""
    versions = defaultdict(list)
    current = {}
    for day in days:
        ts = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        todays = {k: p for (d, k), p in staged.items() if d == day}
        for k, p in todays.items():
            if k not in current:
                versions[k].append((p, 0, ts))
                current[k] = p
            elif differs(current[k], p):
                versions[k].append((p, 0, ts))
                current[k] = p
        if snapshot:
            for k in list(current):
                if k not in todays and (day, k) not in protected:
                    versions[k].append((current.pop(k), 1, ts))
    return versions


def history(versions):
    out = []
    for k, vs in versions.items():
        for i, (p, flag, frm) in enumerate(vs):
            to = vs[i + 1][2] - dt.timedelta(seconds=1) if i + 1 < len(vs) else OPEN
            out.append((k, *p, flag, frm, to))
    return out


class Model:
    def __init__(self, sf_dir):
        self.raw = {e.name: rows(f"{sf_dir}/{e.raw_table}.parquet") for e in schemas.ENTITIES}
        kinds = defaultdict(set)
        for e in schemas.ENTITIES:
            for r in self.raw[e.name]:
                d = file_date(r["file_name"], e.file_kind)
                if d:
                    kinds[d].add(e.file_kind)
        self.days = []
        for d in sorted(kinds):
            if len(kinds[d]) < 3:
                break
            self.days.append(d)
        self.versions = {}
        for e in schemas.ENTITIES:
            staged, protected = stage(self.raw[e.name], e)
            self.versions[e.name] = merge(staged, protected, self.days, e.snapshot)
        self.clients = rows(f"{sf_dir}/bank_clients.parquet")
        accounts = {a["account"]: a for a in rows(f"{sf_dir}/bank_accounts.parquet")}
        by_client = defaultdict(list)
        for c in self.clients:
            by_client[c["client_id"]].append(c)
        self.chains = defaultdict(list)  # card -> [(account row, client row)]
        for card in rows(f"{sf_dir}/bank_cards.parquet"):
            acct = [a for a in [accounts.get(card["account"])] if a]
            for a in acct:
                for c in by_client.get(a["client"], []):
                    self.chains[card["card_num"].rstrip(" ")].append((a, c))

    def live_tx(self, upto=None):
        out = []
        for k, vs in self.versions["transactions"].items():
            for p, flag, frm in vs:
                if flag == 0 and (upto is None or frm <= upto):
                    out.append(dict(zip(("transaction_id",) + schemas.TRANSACTIONS.payload, (k, *p)), effective_from=frm))
        return out

    @staticmethod
    def fio(c):
        return " ".join(x or "" for x in (c["last_name"], c["first_name"], c["patronymic"]))

    def findings(self, as_of, upto=None):
        """Rows of the four rules over versions loaded by ``upto``."""
        tx = self.live_tx(upto)
        out = []
        # Rules 1 and 2.
        listed = {k for k, vs in self.versions["blacklist"].items()
                  if any(f == 0 and (upto is None or frm <= upto) for _, f, frm in vs)}
        expired = {c["passport_num"] for c in self.clients
                   if c["passport_num"] is not None and c["passport_valid_to"] is not None
                   and c["passport_valid_to"] < as_of}
        bad = listed | expired
        first1, first2 = {}, {}
        for t in tx:
            for a, c in self.chains.get(t["card_num"], []):
                p = c["passport_num"]
                if p is None:
                    continue
                if p in bad:
                    first1[p] = min(first1.get(p, t["transaction_date"]), t["transaction_date"])
                if a["valid_to"] is not None and a["valid_to"] < as_of:
                    first2[p] = min(first2.get(p, t["transaction_date"]), t["transaction_date"])
        for label, first in ((schemas.LABEL_BAD_PASSPORT, first1), (schemas.LABEL_EXPIRED_CONTRACT, first2)):
            for c in self.clients:
                if c["passport_num"] in first:
                    out.append((first[c["passport_num"]], c["passport_num"], self.fio(c), c["phone"], label, as_of))
        # Rule 3.
        cities = defaultdict(dict)
        for k, vs in self.versions["terminals"].items():
            for p, flag, frm in vs:
                if flag == 0 and (upto is None or frm <= upto):
                    cities[k][p[1]] = 1
        by_card = defaultdict(list)
        for t in tx:
            for city in cities.get(t["terminal"], {}):
                by_card[t["card_num"]].append((t["transaction_date"], t["transaction_id"], city))
        hop_at = {}
        for card, seq in by_card.items():
            seq.sort(key=lambda r: (r[0], r[1], (r[2] is None, r[2] or "")))
            for prev, cur in zip(seq, seq[1:]):
                if (prev[2] is not None and cur[2] is not None and prev[2] != cur[2]
                        and cur[0] < prev[0] + dt.timedelta(hours=1)):
                    hop_at[card] = min(hop_at.get(card, cur[0]), cur[0])
        # Rule 4.
        probe = []
        by_card = defaultdict(list)
        for t in tx:
            by_card[t["card_num"]].append(t)
        for card, seq in by_card.items():
            seq.sort(key=lambda r: (r["transaction_id"], r["effective_from"]))
            for w in zip(seq, seq[1:], seq[2:], seq[3:]):
                res = [r["oper_result"] for r in w]
                am = [r["amount"] for r in w]
                if res == ["REJECT", "REJECT", "REJECT", "SUCCESS"] and None not in am \
                        and am[0] > am[1] > am[2] > am[3] \
                        and w[3]["transaction_date"] < w[0]["transaction_date"] + dt.timedelta(minutes=20):
                    probe.append((card, w[3]["transaction_date"]))
        for label, items in ((schemas.LABEL_CITY_HOP, hop_at.items()), (schemas.LABEL_AMOUNT_PROBING, probe)):
            for card, when in items:
                for _, c in self.chains.get(card, []):
                    out.append((when, c["passport_num"], self.fio(c), c["phone"], label, as_of))
        return out

    def city_hop_point_in_time(self, as_of):
        """Rule 3 with each transaction version at the terminal version valid at its load time."""
        valid = defaultdict(list)  # terminal -> [(from, to, city)] over non-tombstones
        for k, vs in self.versions["terminals"].items():
            for i, (p, flag, frm) in enumerate(vs):
                to = vs[i + 1][2] - dt.timedelta(seconds=1) if i + 1 < len(vs) else OPEN
                if flag == 0:
                    valid[k].append((frm, to, p[1]))
        by_card = defaultdict(list)
        for t in self.live_tx():
            for frm, to, city in valid.get(t["terminal"], []):
                if frm <= t["effective_from"] <= to:
                    by_card[t["card_num"]].append((t["transaction_date"], t["transaction_id"], city))
        out = []
        for card, seq in by_card.items():
            seq.sort(key=lambda r: (r[0], r[1], (r[2] is None, r[2] or "")))
            hops = [cur[0] for prev, cur in zip(seq, seq[1:])
                    if prev[2] is not None and cur[2] is not None and prev[2] != cur[2]
                    and cur[0] < prev[0] + dt.timedelta(hours=1)]
            if hops:
                for _, c in self.chains.get(card, []):
                    out.append((min(hops), c["passport_num"], self.fio(c), c["phone"], schemas.LABEL_CITY_HOP, as_of))
        return out

    def replay(self):
        report, seen = [], set()
        for day in self.days:
            ts = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            new = [f for f in self.findings(ts, upto=ts) if (f[0], f[1], f[4]) not in seen]
            report.extend(new)
            seen.update((f[0], f[1], f[4]) for f in new)
        return report
