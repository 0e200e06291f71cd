"""A plain-Python walk of saved answers, written from the flattening rules.

It is deliberately simple (one document at a time, no Spark) so the Spark
walk can be compared with it on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ADDRESS = ("btq", "voie", "novoie", "codvoie", "commune", "typvoie", "codepostal")
DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def is_num(x):
    return (isinstance(x, (int, float)) and not isinstance(x, bool))


def parse_date(text):
    if not DATE.match(text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def saved_answers(rows):
    """rows: dicts of tile_responses; distinct status-200 rows as (tile key, row)."""
    seen = set()
    out = []
    for r in rows:
        if r["status"] != 200:
            continue
        ident = tuple(sorted(r.items()))
        if ident in seen:
            continue
        seen.add(ident)
        out.append(((r["run_id"], r["zone_id"], r["tile_path"]), r))
    return out


def walk(body):
    """Returns (parcels, classes, stop, skipped) for one body.

    parcels: list of dicts with positions and fields, before date checks.
    stop: (path, field) or None. skipped: non-object elements before the stop.
    """
    try:
        doc = json.loads(body)
    except ValueError:
        return [], [], ("body", "body"), 0
    if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
        return [], [], ("body", "body"), 0
    parcels, classes, skipped = [], [], 0
    for fi, feat in enumerate(doc["features"]):
        props = feat.get("properties") if isinstance(feat, dict) else None
        checks = []
        if not isinstance(props, dict):
            return parcels, classes, (f"f{fi}", "properties"), skipped
        typ = props.get("typologie")
        nat = props.get("nature_mutation")
        fields = [
            ("vefa", props.get("vefa"), lambda v: isinstance(v, bool)),
            ("datemut", props.get("datemut"), lambda v: isinstance(v, str)),
            ("typologie.libelle", typ.get("libelle") if isinstance(typ, dict) else None,
             lambda v: isinstance(v, str)),
            ("nature_mutation.libelle", nat.get("libelle") if isinstance(nat, dict) else None,
             lambda v: isinstance(v, str)),
            ("dispositions", props.get("dispositions"), lambda v: isinstance(v, list)),
        ]
        for name, value, ok in fields:
            if not ok(value):
                return parcels, classes, (f"f{fi}", name), skipped
        del checks
        for di, disp in enumerate(props["dispositions"]):
            if not isinstance(disp, dict):
                skipped += 1
                continue
            if not isinstance(disp.get("parcelles"), list):
                return parcels, classes, (f"f{fi}.d{di}", "parcelles"), skipped
            if not is_num(disp.get("valeurfonc")):
                return parcels, classes, (f"f{fi}.d{di}", "valeurfonc"), skipped
            idm = disp.get("idmutation")
            if not (is_int(idm) and 0 <= idm <= 2 ** 63 - 1):
                return parcels, classes, (f"f{fi}.d{di}", "idmutation"), skipped
            for pi, par in enumerate(disp["parcelles"]):
                if not isinstance(par, dict):
                    skipped += 1
                    continue
                path = f"f{fi}.d{di}.p{pi}"
                adr = par.get("adresses")
                checks = [
                    ("dcnt", isinstance(par.get("dcnt"), list)),
                    ("idpar", isinstance(par.get("idpar"), str)),
                    ("parcvendue", isinstance(par.get("parcvendue"), bool)),
                    ("adresses", isinstance(adr, list) and len(adr) > 0 and isinstance(adr[0], dict)),
                ]
                for name, ok in checks:
                    if not ok:
                        return parcels, classes, (path, name), skipped
                first = adr[0]
                row = {"feature_pos": fi, "disposition_pos": di, "parcel_pos": pi,
                       "idpar": par["idpar"], "idmutation": idm, "vefa": props["vefa"],
                       "typologie": typ["libelle"], "datemut_text": props["datemut"],
                       "nature": nat["libelle"], "valeur_fonciere": float(disp["valeurfonc"]),
                       "vendu": par["parcvendue"]}
                for k in ADDRESS:
                    v = first.get(k)
                    row[k] = v if isinstance(v, str) else None
                parcels.append(row)
                for ci, c in enumerate(par["dcnt"]):
                    if (isinstance(c, dict) and isinstance(c.get("libregroupement"), str)
                            and is_num(c.get("surface")) and c["surface"] >= 1):
                        classes.append({"feature_pos": fi, "disposition_pos": di, "parcel_pos": pi,
                                        "class_pos": ci, "libelle": c["libregroupement"],
                                        "surface": float(c["surface"])})
    return parcels, classes, None, skipped
