"""Signatures for licences, waivers and reservations of rights, in order of precedence.

Patterns match normalised text: lowercase words joined by single spaces, so `GPL-2.0+` becomes `gpl 2 0`. A pattern must
match whole words and include one of its keywords, otherwise the keyword prefilter would skip it.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A detection rule, evaluated only on texts that contain one of its `keywords` as a whole word."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def _build_tier(
    priority: int, confidence: float, *rules: tuple[str, str, str]
) -> tuple[Signature, ...]:
    return tuple(
        Signature(label, tuple(keywords.split()), regex, priority, confidence)
        for label, keywords, regex in rules
    )


def _version_pattern(major: int, minor: int = 0) -> str:
    """Return a regex for the version after a licence name, such as `version 2`, `v2.0` or `ver. 2.1`."""
    return rf" (?:version |ver |v ?)?{major}" + (
        f" {minor}" if minor else r"(?: 0|(?! [1-9]\b))"
    )


def _word_gap_pattern(max_words: int) -> str:
    """Return a non-greedy regex that matches up to `max_words` additional words."""
    return f"(?: [^ ]+){{0,{max_words}}}?"


_LICENSE = "licen[cs]e"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|covered) under(?: the terms of)?(?: the| an?)?"
_OR_LATER = f"(?: of the {_LICENSE})? or(?: at your option)?(?: any)? (?:later|newer|higher)(?: version)?"
_GPL = f"general public {_LICENSE}"
_FSF = "(?: as published by the free software foundation)?(?: either)?"
_LGPL = f"(?:gnu )?(?:lesser|library) {_GPL}"
_AGPL = f"(?:gnu )?affero {_GPL}"
_FDL = f"(?:gnu )?free documentation {_LICENSE}"
_SPDX_TAG = f"spdx {_LICENSE} identifier"
_CC_URL = "creativecommons org licenses"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_OSI = "opensource org licenses?"
_GNU_URL = "gnu org (?:licenses|copyleft)(?: old licenses)?"

# A statement that a licence does not apply takes priority over any overlapping mention of it.
_NEGATION_SIGNATURES = _build_tier(
    60,
    0.0,
    (
        "denied",
        "gpl lgpl agpl",
        f"(?:not|never|no longer) {_LICENSED_UNDER} (?:gnu )?[al]?gpl",
    ),
    (
        "denied",
        "general",
        f"(?:not|never|no longer) {_LICENSED_UNDER} (?:gnu )?(?:lesser |affero )?{_GPL}",
    ),
    (
        "denied",
        "mit bsd apache",
        f"(?:not|never|no longer) {_LICENSED_UNDER} (?:mit|bsd|apache)(?: {_LICENSE})?",
    ),
    (
        "denied",
        "commons",
        f"(?:not|never|no longer) {_LICENSED_UNDER} creative commons",
    ),
    (
        "denied",
        "domain",
        "(?:not|never|no longer)(?: yet| placed| released)? in(?:to)? the public domain",
    ),
)

_SPDX_SIGNATURES = _build_tier(
    50,
    1.0,
    ("mit-0", "spdx", f"{_SPDX_TAG} mit 0"),
    ("mit", "spdx", f"{_SPDX_TAG} mit"),
    ("apache-2.0", "spdx", f"{_SPDX_TAG} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX_TAG} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX_TAG} bsd 3 clause"),
    ("0bsd", "spdx", f"{_SPDX_TAG} 0bsd"),
    ("isc", "spdx", f"{_SPDX_TAG} isc"),
    ("zlib", "spdx", f"{_SPDX_TAG} zlib"),
    ("unlicense", "spdx", f"{_SPDX_TAG} unlicense"),
    ("bsl-1.0", "spdx", f"{_SPDX_TAG} bsl 1 0"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX_TAG} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX_TAG} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX_TAG} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX_TAG} gpl 3 0(?: only)?"),
    ("lgpl-2.1", "spdx", f"{_SPDX_TAG} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX_TAG} lgpl 3 0"),
    ("agpl-3.0", "spdx", f"{_SPDX_TAG} agpl 3 0"),
    ("mpl-2.0", "spdx", f"{_SPDX_TAG} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX_TAG} epl 2 0"),
    ("python-2.0", "spdx", f"{_SPDX_TAG} (?:python|psf) 2 0"),
    ("postgresql", "spdx", f"{_SPDX_TAG} postgresql"),
    ("curl", "spdx", f"{_SPDX_TAG} curl"),
    (
        "proprietary",
        "spdx",
        f"{_SPDX_TAG} licenseref{_word_gap_pattern(2)} (?:proprietary|commercial)",
    ),
)

_URL_SIGNATURES = _build_tier(
    40,
    0.95,
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", f"{_OSI} mit"),
    ("bsd-2-clause", "opensource", f"{_OSI} bsd (?:2 clause|license php)"),
    ("bsd-3-clause", "opensource", f"{_OSI} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI} isc"),
    ("gpl-2.0", "gnu", f"{_GNU_URL} gpl 2 0"),
    ("gpl-3.0", "gnu", f"{_GNU_URL} gpl 3 0"),
    ("gpl", "gnu", f"{_GNU_URL} gpl"),
    ("lgpl-2.1", "gnu", f"{_GNU_URL} lgpl 2 1"),
    ("lgpl-3.0", "gnu", f"{_GNU_URL} lgpl 3 0"),
    ("lgpl", "gnu", f"{_GNU_URL} (?:lgpl|lesser)"),
    ("agpl-3.0", "gnu", f"{_GNU_URL} agpl(?: 3 0)?"),
    ("gfdl", "gnu", f"{_GNU_URL} fdl"),
    ("mpl-2.0", "mozilla", "mozilla org(?: en us)? mpl 2 0"),
    ("mpl-1.1", "mozilla", "mozilla org(?: en us)? mpl(?: mpl)? 1 1"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:v20|2 0)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("lppl", "lppl", "latex project org lppl"),
    ("unicode", "unicode", "unicode org (?:copyright html|license txt)"),
    ("in-copyright", "rightsstatements", "rightsstatements org (?:vocab|page) inc"),
)

# Excerpts from licence texts, to detect documents that include a licence without naming it.
_LICENSE_TEXT_SIGNATURES = _build_tier(
    30,
    0.9,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl",
        "hereby",
        "hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "obtaining",
        "free of charge to any person obtaining a copy of (?:the unicode )?data files",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby",
        "software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-2-clause",
        "distribution",
        "other materials provided with the distribution this software is provided",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of{_word_gap_pattern(20)} may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE} v 2 0",
    ),
    ("cddl", "cddl", "cddl header (?:start|end)"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    (
        "fsf-all-permissive",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "gives unlimited permission to copy(?: and or)? distribute",
    ),
    (
        "verbatim-copying",
        "verbatim",
        "verbatim copying and distribution of this entire (?:article|document)",
    ),
    ("gfdl", "invariant", "with no invariant sections(?: with)? no front cover texts"),
    (
        "cc0",
        "waived",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "gutenberg",
        "ebook",
        f"this ebook is for the use of anyone anywhere{_word_gap_pattern(12)} at no cost",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "classpath-exception",
        "independent",
        "permission to link this library with independent modules to produce",
    ),
)

_NAME_SIGNATURES = _build_tier(
    20,
    0.85,
    ("agpl-3.0", "affero", f"{_AGPL}{_FSF}{_version_pattern(3)}"),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl{_version_pattern(3)}|agplv?3"),
    (
        "agpl",
        "affero agpl",
        f"{_AGPL}|gnu agpl|{_LICENSED_UNDER} agpl(?! (?:version |v)?3)",
    ),
    ("lgpl-3.0", "lesser library", f"{_LGPL}{_FSF}{_version_pattern(3)}"),
    ("lgpl-2.1", "lesser library", f"{_LGPL}{_FSF}{_version_pattern(2, 1)}"),
    ("lgpl-2.0", "lesser library", f"{_LGPL}{_FSF}{_version_pattern(2)}"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"(?:gnu )?lgpl{_version_pattern(3)}|lgplv?3"),
    (
        "lgpl-2.1",
        "lgpl lgplv2 lgpl2",
        f"(?:gnu )?lgpl{_version_pattern(2, 1)}|lgplv?2 1",
    ),
    ("lgpl", "lesser library lgpl", f"{_LGPL}|gnu lgpl"),
    (
        "gpl-3.0-or-later",
        "general",
        f"(?:gnu |(?<!lesser )(?<!library )(?<!affero )){_GPL}{_FSF}{_version_pattern(3)}{_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "general",
        f"(?:gnu |(?<!lesser )(?<!library )(?<!affero )){_GPL}{_FSF}{_version_pattern(2)}{_OR_LATER}",
    ),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?{_GPL}{_FSF}{_version_pattern(3)}|version 3 of the gnu {_GPL}",
    ),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?{_GPL}{_FSF}{_version_pattern(2)}|version 2 of the gnu {_GPL}",
    ),
    ("gpl-1.0", "general", f"(?:gnu )?{_GPL}{_FSF}{_version_pattern(1)}"),
    (
        "gpl-3.0-or-later",
        "gpl gplv3 gpl3",
        f"(?:gpl{_version_pattern(3)}|gplv?3){_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gplv2 gpl2",
        f"(?:gpl{_version_pattern(2)}|gplv?2){_OR_LATER}",
    ),
    ("gpl-3.0", "gpl gplv3 gpl3", f"gpl{_version_pattern(3)}|gplv?3"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"gpl{_version_pattern(2)}|gplv?2"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{_FDL}|gfdl){_version_pattern(1, 3)}"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{_FDL}|gfdl){_version_pattern(1, 2)}"),
    ("gfdl", "documentation gfdl", f"{_FDL}|gfdl"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("apache-2.0", "apache", f"apache(?: software)? {_LICENSE}{_version_pattern(2)}"),
    (
        "apache-2.0",
        "apache",
        f"apache{_version_pattern(2)} {_LICENSE}d?|{_LICENSED_UNDER} apache{_version_pattern(2)}",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache(?: software)? {_LICENSE}{_version_pattern(1, 1)}",
    ),
    ("apache", "apache", f"apache(?: software)? {_LICENSE}"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("mit", "license licence licensed licenced", f"(?:mit|expat) {_LICENSE}d?"),
    ("mit", "under", f"{_LICENSED_UNDER} mit(?! 0| no attribution| {_LICENSE})"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("0bsd", "bsd 0bsd", "(?:zero|0) clause bsd|bsd zero clause|0bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4 clause|four clause|original) bsd {_LICENSE}",
    ),
    ("bsd", "bsd", f"bsd(?: style)? {_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa(?: open source)? {_LICENSE}"),
    ("python-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("freetype", "freetype", f"freetype(?: project)? {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode(?: inc)? {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0", "oak", f"blue oak model {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE}{_version_pattern(2)}"),
    (
        "artistic-1.0",
        "artistic",
        f"artistic {_LICENSE}{_version_pattern(1)}|perl artistic {_LICENSE}",
    ),
    ("perl", "perl", "under the same terms as perl(?: 5)? itself"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl){_version_pattern(2)}",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl){_version_pattern(1, 1)}",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    (
        "epl-2.0",
        "eclipse epl",
        f"eclipse public {_LICENSE}{_version_pattern(2)}|epl 2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"eclipse public {_LICENSE}{_version_pattern(1)}|epl 1 0",
    ),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "common", f"common public attribution {_LICENSE}"),
    (
        "cddl",
        "development cddl",
        f"common development and distribution {_LICENSE}|cddl 1 [01]",
    ),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat(?: public)? {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    (
        "eupl",
        "european eupl",
        f"european union public {_LICENSE}|eupl(?: v| version)? v?1 [012]",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill", "cecill", "cecill"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ubuntu-font", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beerware beer", f"beer ?ware {_LICENSE}"),
    ("sspl", "server sspl", f"server side public {_LICENSE}|sspl{_version_pattern(1)}"),
    ("busl", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("commons-clause", "clause", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    (
        "polyform",
        "polyform",
        "polyform (?:shield|strict|perimeter|small business|internal use|free trial)",
    ),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "openrail",
        "openrail rail responsible",
        f"openrail|open rail m|responsible ai {_LICENSE}",
    ),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    (
        "cc-by",
        "attribution",
        f"{_CC}|attribution [1-4] [05] (?:international|unported|generic)",
    ),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    (
        "cc0",
        "cc0 zero",
        "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?|(?:creative commons|cc) zero",
    ),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "namensnennung [1-4] [05]"),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?(?:attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?(?:attribution|paternité) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("gpl", "générale", "licence publique générale(?: gnu)?"),
    ("gpl", "pública", "licencia pública general(?: de)? gnu|licença pública geral"),
    (
        "mit",
        "lizenz licence licencia",
        "unter der mit lizenz|(?:sous licence|bajo(?: la)? licencia) mit",
    ),
    ("odbl", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("ogl-canada", "government", f"open government {_LICENSE} canada"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE}"),
)

# The three phrases that every scan counts, even when a more specific signature overlaps them.
CORE_PHRASES = _build_tier(
    10,
    0.7,
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

_NOTICE_SIGNATURES = _build_tier(
    10,
    0.6,
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "diritti", "tutti i diritti(?: sono)? riservati"),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "prawa", "wszelkie prawa zastrzeżone"),
    ("reserved", "права", "[Вв]се права защищены"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("in-copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
    (
        "in-copyright",
        "copyright",
        "(?:is|are) protected (?:by|under)(?: international| u s)? copyright",
    ),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "unpublished", "unpublished proprietary source code"),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "no-reproduction",
        "reproduced",
        f"no part of this{_word_gap_pattern(3)} may be reproduced",
    ),
    (
        "no-reproduction",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction|distribution){_word_gap_pattern(10)} prohibited",
    ),
    (
        "no-reproduction",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        "written",
        f"not be (?:reproduced|copied|distributed){_word_gap_pattern(12)} without{_word_gap_pattern(3)} written",
    ),
    ("no-reproduction", "interdite", f"reproduction{_word_gap_pattern(6)} interdite"),
    ("no-reproduction", "prohibida", "prohibida (?:su|la) reproducción"),
    (
        "non-commercial",
        "only",
        f"for(?: personal(?: and)?)? {_NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
    ("internal-only", "internal", "for internal use only"),
    (
        "no-text-mining",
        "mining",
        f"(?:including (?:those|rights) for|reserves?{_word_gap_pattern(8)} for) text and data mining",
    ),
    (
        "no-text-mining",
        "train training",
        f"not be used (?:to train|for training){_word_gap_pattern(3)} (?:ai|models)",
    ),
    (
        "public-domain",
        "domain",
        "(?:is|are|placed|released|dedicated)(?: it)? (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "public domain (?:mark|dedication)"),
    (
        "public-domain",
        "copyright",
        "no known copyright restrictions|not subject to copyright",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    (
        "us-government-work",
        "government",
        "work of the (?:u s|us|united states)(?: federal)? government",
    ),
    (
        "creative-commons",
        "commons",
        f"creative commons {_LICENSE}d?|{_LICENSED_UNDER} creative commons",
    ),
    ("gpl", "gpl", f"gnu gpl|{_LICENSED_UNDER} gpl|gpl {_LICENSE}d?"),
    ("lgpl", "lgpl", f"{_LICENSED_UNDER} lgpl|lgpl {_LICENSE}d?"),
    ("dual-licensed", "dual", f"dual {_LICENSE}d"),
    ("copyright-notice", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9]{2}"),
)

SIGNATURES = (
    *_NEGATION_SIGNATURES,
    *_SPDX_SIGNATURES,
    *_URL_SIGNATURES,
    *_LICENSE_TEXT_SIGNATURES,
    *_NAME_SIGNATURES,
    *CORE_PHRASES,
    *_NOTICE_SIGNATURES,
)
