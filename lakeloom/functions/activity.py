"""Classification of hub log messages into user activities.

Each rule maps event codes to an activity label and says where the login sits
in the message: split the message on white space (``None``) or on a literal
separator, take the token at a Python-style index, then remove the listed
strings in order. Codes without a rule, missing tokens and empty logins give
no activity.

The rule table becomes a constant map from event code to rule, applied by
one generic expression, so classification stays inside generated code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.text import split_ws


@dataclass(frozen=True)
class ActivityRule:
    codes: tuple[str, ...]
    separator: str | None  # None: runs of white space
    index: int
    remove: tuple[str, ...]
    label: str
    status: str = "live"  # "live", "shadowed" (defined but never applied) or "unreachable"


# Activity rules of the hub log warehouse, in their established order: event
# codes, separator, token index, strings removed from the token (in order),
# activity label and status. Labels are kept exactly as the warehouse has
# always stored them, including the spelling "sever" and the trailing blank of
# code 567. The first four rules were defined but their result was always
# overwritten, so they apply only with include_shadowed=True; the second rule
# for 1143/1203 can never apply because the first one takes those codes.
ACTIVITY_RULES: tuple[ActivityRule, ...] = (
    ActivityRule(("43", "44"), None, -1, (), "logged out", "shadowed"),
    ActivityRule(("61", "85", "111"), None, 3, (), "spawning sever with advanced configuration option", "shadowed"),
    ActivityRule(("148",), None, -1, (), "user is running", "shadowed"),
    ActivityRule(("167",), None, 1, (), "server is already active", "shadowed"),
    ActivityRule(("238",), None, -1, (), "adding role for user"),
    ActivityRule(("257", "333"), None, 2, (), "adding user to proxy"),
    ActivityRule(("281", "359"), None, 2, (), "removing user from proxy"),
    ActivityRule(("361",), None, 1, (), "user requested new auth token"),
    ActivityRule(("380",), None, 3, (), "previous spawn failed"),
    ActivityRule(("402", "394"), None, 0, (), "pending spawn"),
    ActivityRule(("567",), "/", 4, (), "stream closed while handling "),
    ActivityRule(("626",), None, 1, (), "server is already started"),
    ActivityRule(("651",), "-", 2, (), "creating oauth client for user"),
    ActivityRule(("664", "749"), None, 1, (), "server is ready"),
    ActivityRule(("681",), None, 0, ("'s",), "server failed to start"),
    ActivityRule(("689",), None, 3, ("'s",), "unhandled error starting with timeout"),
    ActivityRule(("738",), None, 0, (",", "'s"), "server never showed up and giving up"),
    ActivityRule(("757", "810"), None, -1, (), "logged in"),
    ActivityRule(("904", "963"), None, 1, (), "server took time to start"),
    ActivityRule(("1067", "2022"), None, 1, (), "user server stopped with exit code 1"),
    ActivityRule(("1110", "1170"), None, 1, (), "server took time to stop"),
    ActivityRule(("1143", "1203"), None, 1, (":",), "server is slow to stop"),
    ActivityRule(("1344", "1409"), "/", 3, (), "failing suspected api request to not-running server"),
    ActivityRule(("1143", "1203"), None, 1, ("/",), "server is slow to stop", "unreachable"),
    ActivityRule(("1415",), None, -1, (), "admin requesting spawn on behalf"),
    ActivityRule(("1437",), None, 1, (), "user requested server which user do not own"),
    ActivityRule(("1840",), None, 4, ("jupyter-", ","), "attempting to create pod with timeout"),
    ActivityRule(("1857",), None, 3, ("jupyter-", ","), "found existing pod and attempting to kill"),
    ActivityRule(("1861",), None, 2, ("jupyter-", ","), "killed pod and will try starting singleuser pod again"),
    ActivityRule(("1875", "2469", "2509"), None, 4, ("claim-", "jupyter-", ","), "attempt to create pvc with timeout"),
    ActivityRule(("1887", "2525"), None, 1, ("claim-",), "pvc already exists"),
    ActivityRule(("1961", "2044"), None, 1, ("jupyter-",), "restarting pod reflector"),
    ActivityRule(("1997", "2780"), "-", -1, (), "deleting pod"),
    ActivityRule(("2069",), None, 0, (",",), "user does not appear to be running and shutting it down"),
    ActivityRule(("2077", "2504"), None, 0, (), "still running"),
    ActivityRule(("2085",), None, 0, (), "server appears to have stopped while the hub was down"),
    ActivityRule(("2170",), "-", -1, (), "deleting oauth client"),
)


def rules(include_shadowed: bool = False) -> tuple[ActivityRule, ...]:
    """The rules that apply: live ones, plus the shadowed ones on request."""
    wanted = {"live", "shadowed"} if include_shadowed else {"live"}
    return tuple(r for r in ACTIVITY_RULES if r.status in wanted)


def known_codes(include_shadowed: bool = False) -> list[str]:
    return [code for rule in rules(include_shadowed) for code in rule.codes]


RULE_MAP_TYPE = "map<string,struct<sep:string,index:int,r1:string,r2:string,r3:string,label:string>>"


def rule_map(include_shadowed: bool = False) -> Column:
    """Constant map from event code to its rule: separator regex (NULL for
    white space), 1-based or negative index, up to three strings to remove
    (``''`` when unused) and the label.

    Built from one JSON literal, which the optimizer folds into a constant,
    instead of hundreds of separate literal expressions.
    """
    entries = {}
    for rule in rules(include_shadowed):
        removes = list(rule.remove) + [""] * (3 - len(rule.remove))
        spec = {
            "sep": None if rule.separator is None else _regex_literal(rule.separator),
            "index": rule.index + 1 if rule.index >= 0 else rule.index,
            "r1": removes[0], "r2": removes[1], "r3": removes[2],
            "label": rule.label,
        }
        for code in rule.codes:
            entries[code] = spec
    return F.from_json(F.lit(json.dumps(entries)), RULE_MAP_TYPE)


def classify(event_code: Column, message: Column,
             include_shadowed: bool = False) -> dict[str, Column]:
    """``login`` and ``log`` (activity label) for a message with a given event code.

    The code looks up its rule in a constant map and one generic expression
    applies it, so the generated code stays small however many rules exist.
    Both outputs are NULL when the code has no rule or the wanted token is
    missing; the login may be ``''`` (callers drop those rows).
    """
    spec = F.try_element_at(rule_map(include_shadowed), event_code)
    tokens = F.when(spec["sep"].isNull(), split_ws(message)).otherwise(
        F.split(message, spec["sep"]))
    token = F.try_element_at(tokens, spec["index"])
    login = F.replace(F.replace(F.replace(token, spec["r1"], F.lit("")), spec["r2"], F.lit("")),
                      spec["r3"], F.lit(""))
    return {"login": login, "log": spec["label"]}


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
