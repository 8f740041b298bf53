"""Judging web pages by their address: host and path rules first, then a weighted vocabulary."""

from __future__ import annotations

import ahocorasick
from pyspark.sql import DataFrame

from kinrank.llm.frames import map_texts

#: Terms that on their own mark an address as unwanted: English, then Spanish and Portuguese, French, German and Italian.
STRICT_TERMS = (
    "adult", "bdsm", "betting", "camgirls", "casino", "casinos", "cialis", "erotic", "escort", "escorts", "gambling", "hentai",
    "hookup", "jackpot", "levitra", "malware", "milf", "nsfw", "nude", "nudes", "phishing", "pills", "poker", "porn", "porno",
    "pornhub", "roulette", "sex", "sexcam", "slots", "spam", "sportsbook", "torrent", "viagra", "warez", "webcams", "xnxx",
    "xvideos", "xxx",
    "apostas", "apuestas", "desnudas", "pornografia", "putas", "ruleta", "tragamonedas",
    "coquines", "porno-gratuit", "paris-sportifs", "salope",
    "gluecksspiel", "glücksspiel", "nackt", "potenzmittel", "spielautomaten", "sportwetten",
    "scommesse", "sesso",
)

#: Terms that are common in good addresses too; several different ones together mark an address as unwanted. Same languages.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "buy", "cheap", "click", "coupon", "crack", "dating", "deal", "deals", "discount",
    "download", "farm", "free", "hot", "keygen", "loan", "loans", "lottery", "money", "offer", "pharmacy", "popup",
    "prize", "promo", "replica", "track", "tracker", "win", "winner",
    "barato", "comprar", "descuento", "dinero", "farmacia", "ganar", "gratis", "loteria", "oferta", "ofertas", "premio", "prestamos",
    "gagner", "gratuit", "loterie", "pas-cher", "pharmacie", "remise", "rencontres",
    "angebot", "apotheke", "billig", "geld", "gewinnen", "gutschein", "kostenlos", "kredit", "rabatt",
    "prestiti", "sconto", "vincere",
)

#: Phrases in which such terms are harmless; what stands inside one of them does not count.
HARMLESS_PHRASES = (
    "adult-education", "adult-learners", "adult-learning", "adult-literacy", "adult-social-care", "anti-malware", "anti-phishing",
    "anti-spam", "birth-control-pills", "expansion-slots", "malware-analysis", "malware-removal", "opposite-sex", "phishing-awareness",
    "problem-gambling", "same-sex", "sex-discrimination", "sex-education", "sex-ratio", "spam-filter", "time-slots", "young-adult",
)

#: Address rules as (verdict, host, path): a rule holds for its host and all subdomains, on paths that start with its path.
ADDRESS_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_JOINTS = str.maketrans(" _+", "---")


def split_address(url: str | None) -> tuple[str, str]:
    """Host, with A to Z in lower case, and path of an address; both are empty without ``://``."""
    scheme, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    cut = min((at for at in (rest.find("?"), rest.find("#")) if at >= 0), default=len(rest))
    host, slash, path = rest[:cut].partition("/")
    return host.translate(_LOWER), slash + path


def term_automaton(strict: tuple[str, ...], soft: tuple[str, ...], harmless: tuple[str, ...] = ()) -> ahocorasick.Automaton:
    """Finds all terms in one pass over an address; a term in several lists is harmless before strict before soft."""
    automaton = ahocorasick.Automaton()
    for kind, terms in (("soft", soft), ("strict", strict), ("harmless", harmless)):
        for term in terms:
            automaton.add_word(term, (len(term), term, kind))
    automaton.make_automaton()
    return automaton


def unwanted(automaton: ahocorasick.Automaton, url: str, soft_limit: int) -> tuple[bool, int, int]:
    """Verdict, strict hits and distinct soft terms; a hit has no letter or digit directly before or after it.

    Blanks, underscores and plus signs join the words of a phrase as hyphens do.
    """
    text, hits, harmless = url.lower().translate(_JOINTS), [], set()
    for last, (length, term, kind) in automaton.iter(text) if len(automaton) else ():
        start = last - length + 1
        if (start and text[start - 1].isalnum()) or (last + 1 < len(text) and text[last + 1].isalnum()):
            continue
        if kind == "harmless":
            harmless.update(range(start, last + 1))
        else:
            hits.append((start, term, kind))
    strict = sum(kind == "strict" and start not in harmless for start, _, kind in hits)
    soft = len({term for start, term, kind in hits if kind == "soft" and start not in harmless})
    return strict > 0 or soft >= soft_limit, strict, soft


def matching_rule(rules: dict[str, list[tuple[str, str]]], host: str, path: str) -> tuple[str, str] | None:
    """The longest rule (host and path together) for the host or one of its parents, with its verdict."""
    best, name = None, host
    while name:
        for start, verdict in rules.get(name, ()):
            if path.startswith(start) and (best is None or len(name + start) > len(best[0])):
                best = name + start, verdict
        name = name.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[tuple[str, str, str], ...] = ADDRESS_RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, harmless: tuple[str, ...] = HARMLESS_PHRASES, soft_limit: int = 2) -> DataFrame:
    """``(id, host, path, rule, verdict, strict_hits, soft_hits)`` for every row of ``pages``.

    An address that fits a rule gets the longest fitting rule's verdict. Any
    other is blocked if its text holds one strict term or ``soft_limit``
    different soft terms, standing alone between characters that are neither
    letters nor digits, and allowed otherwise. Terms inside a harmless phrase,
    as in ``/adult-education``, do not count. A null or empty address fits no
    rule, has no hits and is allowed. Repeated rows are judged one by one; all
    other columns, such as the page itself, are neither read nor returned.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, []).append((path, verdict))

    def start():
        automaton = term_automaton(strict, soft, harmless)

        def judge(urls):
            out = []
            for raw in urls:
                url = (raw or b"").decode("utf-8", "replace")
                host, path = split_address(url)
                rule = matching_rule(by_host, host, path)
                bad, n_strict, n_soft = unwanted(automaton, url, soft_limit)
                out.append((host, path, rule and rule[0], rule[1] if rule else "block" if bad else "allow", n_strict, n_soft))
            return [list(x) for x in zip(*out, strict=True)]

        return judge

    return map_texts(pages, url_col, [id_col],
                     "host string, path string, rule string, verdict string, strict_hits long, soft_hits long", start)
