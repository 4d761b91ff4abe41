"""Signature rules for license detection, in order of precedence.

A signature is a regular expression over lowercase words joined by single spaces, so "CC BY-SA 4.0" is normalized to
``cc by sa 4 0``. It matches whole words only. ``\\S+`` matches any word, and ``@`` marks the keyword: a whole word,
outside any group, that must be present for the rule to be evaluated. Words before a ``^`` are required context but are
excluded from the detected span. Labels use SPDX identifiers where available.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class EvidenceTier(NamedTuple):
    """Priority and confidence assigned to a category of evidence."""

    priority: int
    confidence: float


DENIAL = EvidenceTier(6, 0.0)
TAG = EvidenceTier(5, 1.0)
WORDING = EvidenceTier(4, 0.95)
VERSIONED = EvidenceTier(3, 0.9)
NAMED = EvidenceTier(2, 0.7)
HINT = EvidenceTier(1, 0.4)


@dataclass(frozen=True)
class Rule:
    """A signature and its label. Unlabelled rules only suppress other matches; ``base`` rules are always reported."""

    label: str | None
    signature: str
    tier: EvidenceTier
    base: bool = False

    def __post_init__(self):
        if (
            self.signature.count("@") != 1
            or "@" not in self._outline
            or "|" in self._outline
        ):
            raise ValueError(
                f"one keyword must be part of every match of {self.signature!r}"
            )
        if re.search(r"\)(?:[*+]|\{\d+,\})", self.signature):
            raise ValueError(f"{self.signature!r} could match any number of words")

    @property
    def max_words(self) -> int:
        """The maximum number of words the rule inspects."""
        return self._outline.count(" ") + 1

    @cached_property
    def _outline(self) -> str:
        """The signature with each group replaced by the maximum number of spaces it can match."""

        def group_to_spaces(match: re.Match) -> str:
            return (
                " "
                * max(alternative.count(" ") for alternative in match[1].split("|"))
                * int(match[2] or 1)
            )

        outline, num_replaced = self.signature, 1
        while num_replaced:
            outline, num_replaced = re.subn(
                r"\(([^()]*)\)(?:\{(?:\d+,)?(\d+)\})?", group_to_spaces, outline
            )
        return outline

    @property
    def keyword(self) -> str:
        """The word a text must contain for the rule to be evaluated."""
        return re.search(r"@(\w+)", self.signature)[1]

    @property
    def regexes(self) -> tuple[str, str]:
        """Plain regexes for the context and the detected span. In non-base rules, "license" also matches "licence"."""
        signature = (
            self.signature
            if self.base
            else re.sub(r"(?<!@)\blicense\b", "licen[cs]e", self.signature)
        )
        context_pattern, _, match_pattern = signature.replace("@", "").rpartition("^")
        return context_pattern, match_pattern


BASE_PHRASES = """
    cc-by     @cc by
    gpl       @general public license
    reserved  all rights @reserved
"""

# False positives to suppress: negated license statements and unrelated phrases such as "license plate".
DENIALS = r"""
    (?:not|never|no longer) @licensed under (?:the |a |an )?(?:gnu )?\S+
    (?:not|never|no longer) @released under (?:the |a |an )?(?:gnu )?\S+
    (?:not|never|no longer) @distributed under (?:the |a |an )?(?:gnu )?\S+
    (?:not|never|no longer) @covered by (?:the |a |an )?(?:gnu )?\S+
    (?:not|never|no longer) (?:yet )?in the public @domain
    @incompatible with (?:the )?(?:gnu )?\S+
    @mit license plates?
    @commercial license plates?
"""

# Excerpts from license texts and standard notices.
LICENSE_TEXTS = r"""
    mit           permission is @hereby granted free of charge to any person obtaining a copy of this software
    mit           the above copyright notice and this permission notice shall be included in all copies or @substantial
    bsl-1.0       permission is @hereby granted free of charge to any person or organization obtaining a copy
    isc           for any purpose with or without fee is @hereby granted provided that the above copyright notice
    0bsd          for any purpose with or without fee is @hereby granted the software is provided
    hpnd          and its documentation for any purpose and without fee is @hereby granted
    ncsa          to deal with the software without @restriction including without limitation
    x11           the name of the x @consortium shall not be used in advertising
    bsd           @redistribution and use in source and binary forms with or without modification are permitted
    bsd           @redistributions of source code must retain the above copyright notice
    bsd           @redistributions in binary form must reproduce the above copyright notice
    bsd-3-clause  neither the name of (?:\S+ ){1,10}nor the names of (?:its|their) contributors may be used to @endorse
    bsd-4-clause  all @advertising materials mentioning features or use of this software must display
    apache-2.0    licensed to the @apache software foundation (?:asf )?under one or more contributor license agreements
    apache-2.0    unless required by @applicable law or agreed to in writing software distributed under the license
    apache-1.1    this product includes software developed by the @apache software foundation
    gpl           the licenses for most software (?:and other practical works )?are designed to take away your @freedom
    agpl-3.0      specifically designed to ensure @cooperation with the community in the case of network server software
    gfdl          with no @invariant sections no front cover texts and no back cover texts
    fsfap         are permitted in any medium without @royalty provided the copyright notice and this notice
    fsful         the free software foundation gives @unlimited permission to copy distribute and modify it
    mpl-2.0       if a copy of the @mpl was not distributed with this file you can obtain one
    zlib          the origin of this software must not be @misrepresented
    zlib          altered source versions must be @plainly marked as such
    unlicense     this is free and @unencumbered software released into the public domain
    cc0-1.0       has @waived all copyright and related or neighbou?ring rights
    ofl           neither the @font software nor any of its individual components
    openssl       this product includes software developed by the @openssl project
    json          the software shall be used for good not @evil
    beerware      you think this stuff is worth it you can buy me a @beer in return
    blessing      in place of a legal notice here is a @blessing
    postgresql    without fee and without a written agreement is @hereby granted
    artistic      under the same terms as @perl (?:5 )?itself
    ruby          under the same terms as @ruby(?: itself)?
    ogl-uk        contains public @sector information licensed under
    proprietary   no part of this (?:publication|book|work|document|website|material) may be @reproduced
    proprietary   may not be (?:\S+ ){0,4}@reproduced (?:\S+ ){0,10}without (?:\S+ ){0,3}(?:permission|consent)
    proprietary   may not be published broadcast @rewritten or redistributed
    proprietary   unauthori[sz]ed (?:use|copying|reproduction|distribution) (?:\S+ ){0,10}@prohibited
    proprietary   is licensed not @sold
"""

# Versioned licenses: label, versions and one name pattern per line. Each line generates one rule for the unversioned
# name and one per version.
VERSIONED_NAMES = """
    agpl        1.0,3.0          (?:gnu )?@affero (?:general public license|gpl)
    agpl        1.0,3.0          (?:gnu )?@agpl
    lgpl        2.1,2.0,3.0      (?:gnu )?(?:lesser|library) @general public license
    lgpl        2.1,2.0,3.0      (?:gnu )?(?:lesser|library) @gpl
    lgpl        2.1,2.0,3.0      (?:gnu )?@lgpl
    gpl         1.0,2.0,3.0      (?:gnu )?@general public license
    gpl         1.0,2.0,3.0      (?:gnu )?@gpl
    gfdl        1.1,1.2,1.3      (?:gnu )?free @documentation license
    gfdl        1.1,1.2,1.3      @gfdl
    apache      1.1,1.0,2.0      @apache (?:software )?license
    mpl         1.1,1.0,2.0      @mozilla public license
    epl         1.0,2.0          @eclipse public license
    cddl        1.1,1.0          common development and @distribution license
    cddl        1.1,1.0          @cddl
    cpl         1.0              @common public license
    eupl        1.1,1.2,1.0      european @union public license
    eupl        1.1,1.2,1.0      @eupl
    artistic    1.0,2.0          @artistic license
    afl         2.1,2.0,3.0      @academic free license
    osl         2.1,2.0,3.0      open @software license
    ecl         1.0,2.0          @educational community license
    ofl         1.1,1.0          (?:sil )?open @font license
    lppl        1.2,1.3c         @latex project public license
    cecill      2.1,2.0          @cecill(?: free software license agreement| license)?
    apsl        1.0,2.0          @apple public source license
    zpl         2.1,2.0          @zope public license
    php         3.01,3.0         @php license
    bsl         1.0              @boost software license
    busl        1.1              @business source license
    sspl        1.0              @server side public license
    elastic     2.0              @elastic license
    upl         1.0              universal @permissive license
    odbl        1.0              (?:open data commons )?open @database license
    odbl        1.0              @odbl
    odc-by      1.0              open data @commons attribution license
    pddl        1.0              public domain @dedication and license
    ogl-uk      1.0,2.0,3.0      open @government license
    mulanpsl    1.0,2.0          @mulan (?:permissive software license|psl)
    blueoak     1.0.0            blue @oak model license
"""

# Creative Commons licenses: each abbreviation maps to a pattern for its full name.
CREATIVE_COMMONS = {
    "by nc nd": "attribution non ?commercial no ?deriv(?:s|atives|ative works)",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc": "attribution non ?commercial",
    "by nd": "attribution no ?deriv(?:s|atives|ative works)",
    "by sa": "attribution share ?alike",
    "by": "attribution",
}
CREATIVE_COMMONS_VERSIONS = "2.5,1.0,2.0,3.0,4.0"

# Abbreviations and URLs that identify a specific license.
IDENTIFIERS = """
    agpl-3.0      (?:gnu )?@agplv3
    lgpl-2.1      (?:gnu )?@lgplv2 1
    lgpl-2.0      (?:gnu )?@lgplv2
    lgpl-3.0      (?:gnu )?@lgplv3
    gpl-2.0       (?:gnu )?@gplv2
    gpl-3.0       (?:gnu )?@gplv3
    apache-2.0    @apache v?2 0 license
    apache-2.0    (?:license|under|under the) @apache v?2 0
    apache-2.0    @apache org licenses license 2 0
    mpl-1.1       @mpl v?1 1
    mpl-2.0       @mpl v?2 0
    epl-1.0       @epl (?:v?1 0|v10)
    epl-2.0       @epl (?:v?2 0|v20)
    bsd-2-clause  @bsd (?:2|two) clause(?: simplified)?(?: license)?
    bsd-2-clause  (?:2 clause|two clause|simplified) @bsd(?: license)?
    bsd-2-clause  @freebsd license
    bsd-3-clause  @bsd (?:3|three) clause(?: license)?
    bsd-3-clause  (?:3 clause|three clause|new|modified|revised) @bsd license
    bsd-4-clause  @bsd (?:4|four) clause(?: license)?
    bsd-4-clause  (?:4 clause|four clause|original) @bsd license
    0bsd          (?:0|zero) clause @bsd(?: license)?
    0bsd          @bsd zero clause(?: license)?
    0bsd          @0bsd
    mit-0         @mit no attribution(?: license)?
    mit           @opensource org licenses? mit
    isc           @opensource org licenses? isc
    ofl-1.1       @ofl v?1 1
    cc0-1.0       @cc0(?: 1 0)?(?: universal)?
    cc0-1.0       creative @commons zero
    cc0-1.0       @creativecommons org publicdomain zero 1 0
    cc-pdm-1.0    @creativecommons org publicdomain mark 1 0
    cc-pdm-1.0    public @domain mark 1 0
    cdla-permissive  community data license @agreement permissive
    cdla-sharing  community data license @agreement sharing
"""

NAMES = """
    mit           @mit (?:style )?licen[cs]ed?
    mit           licen[cs]ed? (?:under )?(?:the )?@mit(?: license)?
    mit           @expat license
    mit           (?:unter|unter der|unter einer|bedingungen der|gemäß der) ^mit @lizenz
    mit           @licencia mit
    x11           @x11 license
    isc           @isc licen[cs]ed?
    bsd           @bsd (?:style |like )?licen[cs]ed?
    zlib          @zlib (?:libpng )?license
    ncsa          @ncsa open source license
    unlicense     the @unlicense
    unlicense     @unlicense org
    wtfpl         @wtfpl
    beerware      @beerware
    beerware      @beer ware license
    psf-2.0       @python software foundation license
    postgresql    @postgresql license
    openssl       @openssl license
    ruby          @ruby license
    vim           @vim license
    sleepycat     @sleepycat license
    unicode       @unicode (?:inc )?license
    w3c           @w3c software (?:and document )?(?:notice and )?license
    ms-pl         @microsoft public license
    ms-rl         microsoft @reciprocal license
    hippocratic   @hippocratic license
    polyform      @polyform (?:noncommercial|small business|shield|strict|perimeter) license
    openrail      (?:creativeml |bigscience )?@openrail
    openrail      @responsible ai license
    lal           licence art @libre
    etalab        licence @ouverte
    dl-de         @datenlizenz deutschland
    gpl           licence publique @générale(?: gnu)?
    gpl           licencia @pública general(?: de)?(?: gnu)?
    classpath-exception  @classpath exception
    gcc-exception @gcc runtime library exception
    llvm-exception  @llvm exceptions?
    commons-clause  @commons clause(?: license condition)?
    public-domain (?:released|placed|dedicated|donated) (?:in|into|to) the public @domain
    public-domain this (?:work|file|code|software|image|text) is in the public @domain
    public-domain @gemeinfrei
    proprietary   end user license @agreement
    proprietary   @proprietary and confidential
    proprietary   confidential and @proprietary
    proprietary   @proprietary license
    reserved      alle rechte @vorbehalten
    reserved      tous @droits r[ée]serv[ée]s
    reserved      todos los @derechos reservados
    reserved      reservados todos los @derechos
    reserved      tutti i @diritti (?:sono )?riservati
    reserved      todos os @direitos reservados
    reserved      alle rechten @voorbehouden
    reserved      wszelkie prawa @zastrzeżone
    no-ai-training  (?:may|must|shall) not be used (?:for|in) (?:the )?@training (?:of )?(?:ai|machine learning)
    no-ai-training  (?:may|must|shall) not be used to @train (?:any )?(?:ai|artificial intelligence|machine learning)
    no-ai-training  including those for text and data @mining
"""

HINTS = r"""
    creative-commons  creative @commons(?: license)?
    creative-commons  some rights @reserved
    copyright       @copyright (?:c |© )?(?:19|20)\d\d
    copyleft        @copyleft
    non-commercial  for (?:personal (?:and )?)?non @commercial (?:use|purposes) only
    non-commercial  not for @commercial use
    research-only   for (?:academic )?@research (?:use|purposes) only
    proprietary     @commercial license
    proprietary     @eula
    permission      @reprinted (?:with|by) (?:kind )?permission
    fair-use        @fair use notice
"""

# SPDX identifiers that have no versioned entry in `VERSIONED_NAMES`.
PLAIN_IDENTIFIERS = "mit-0 mit isc 0bsd bsd-2-clause bsd-3-clause bsd-4-clause zlib unlicense cc0-1.0 wtfpl x11 ms-pl"
# Other tokens allowed between identifiers in an SPDX expression such as "GPL-2.0-or-later WITH Linux-syscall-note OR MIT".
EXPRESSION_WORDS = (
    "or and with only later exception classpath gcc llvm linux syscall note"
)

_VERSION_PREFIX_PATTERN = "(?:license )?(?:as published by the free software foundation )?(?:(?:either )?version |v ?)?"


def _lines(table: str, num_fields: int) -> Iterator[list[str]]:
    return (line.split(maxsplit=num_fields - 1) for line in table.strip().splitlines())


def _parse_rules(table: str, tier: EvidenceTier, base: bool = False) -> list[Rule]:
    return [Rule(label, signature, tier, base) for label, signature in _lines(table, 2)]


def _iter_license_families() -> Iterator[tuple[str, str, str]]:
    yield from _lines(VERSIONED_NAMES, 3)
    for abbreviation, full_name in CREATIVE_COMMONS.items():
        url_pattern = f"@creativecommons org licenses {abbreviation}"
        for name in (
            f"@cc {abbreviation}",
            f"creative @commons (?:{full_name}|{abbreviation})",
            url_pattern,
        ):
            yield f"cc {abbreviation}".replace(
                " ", "-"
            ), CREATIVE_COMMONS_VERSIONS, name


def _build_version_pattern(version: str) -> str:
    """Build the pattern for a tokenized version number. A trailing ".0" is optional unless another digit follows."""
    return re.sub(r" 0$", lambda _: r"(?: 0|(?! \d\b))", version.replace(".", " "))


def _build_rules() -> tuple[Rule, ...]:
    versioned_rules = [
        Rule(
            f"{label}-{version}",
            f"{name} {_VERSION_PREFIX_PATTERN}{_build_version_pattern(version)}",
            VERSIONED,
        )
        for label, versions, name in _iter_license_families()
        for version in versions.split(",")
    ]
    identifiers = dict.fromkeys(
        [*PLAIN_IDENTIFIERS.split(), *(rule.label for rule in versioned_rules)]
    )
    words_by_label = {label: re.sub("[-.]", " ", label) for label in identifiers}
    token_pattern = "|".join(
        dict.fromkeys(" ".join([*words_by_label.values(), EXPRESSION_WORDS]).split())
    )
    compound_tag_prefix = (
        f"@spdx license identifier (?:(?:{token_pattern}) ){{1,20}}(?:or|and) ^"
    )
    return (
        *(Rule(None, signature, DENIAL) for (signature,) in _lines(DENIALS, 1)),
        *(
            Rule(label, f"@spdx license identifier {words}", TAG)
            for label, words in words_by_label.items()
        ),
        *(
            Rule(label, compound_tag_prefix + words, TAG)
            for label, words in words_by_label.items()
        ),
        *_parse_rules(LICENSE_TEXTS, WORDING),
        *versioned_rules,
        *_parse_rules(IDENTIFIERS, VERSIONED),
        *_parse_rules(BASE_PHRASES, NAMED, base=True),
        *(Rule(label, name, NAMED) for label, _, name in _iter_license_families()),
        *_parse_rules(NAMES, NAMED),
        *_parse_rules(HINTS, HINT),
    )


RULES = _build_rules()
