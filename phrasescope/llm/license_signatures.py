"""Signatures of licences: passages of their own texts, standard headers, web addresses and full names.

Each row has a label, a keyword that every match holds, and a pattern over lower-case
words. ``license`` also stands for ``licence``, and ``@`` for the ways to lead up to a version.
"""

from __future__ import annotations

#: Words between two passages of one licence's text.
GAP = r" (?:(?!this software is provided |permission is hereby granted |redistribution and use in )\S+ ){0,400}?"
MIT_TEXT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
BSD_TEXT = "redistribution and use in source and binary forms with or without modifications? (?:are|is) permitted"
BSD_END = f"{GAP}this software is provided"
ISC_TEXT = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
FSF = "(?:@[1-3](?: [01])?)? as published by the free software foundation(?: inc)?"
CC_BOUND = "agree to be bound by the terms and conditions of this creative commons attribution"

#: The licences' own texts and the headers that they ask for. Longer passages stand before their parts.
TEXTS = (
    ("JSON", "evil", f"{MIT_TEXT}{GAP}shall be used for good not evil"),
    ("X11", "advertising", f"{MIT_TEXT}{GAP}except as contained in this notice the names? of{GAP}in advertising"),
    ("NCSA", "endorse", f"{MIT_TEXT}{GAP}to deal with the software{GAP}endorse or promote products"),
    ("MIT-0", "obtaining", f"{MIT_TEXT}{GAP}furnished to do so the software is provided"),
    ("MIT", "obtaining", f"{MIT_TEXT}{GAP}this permission notice(?: including the next paragraph)? shall be included in all copies"),
    ("MIT", "obtaining", MIT_TEXT),
    ("MIT", "substantial", "this permission notice shall be included in all copies or substantial portions of the software"),
    ("BSL-1.0", "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("OFL-1.1", "font", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("OFL-1.1", "font", "this font software is licensed under the sil open font license@1 1"),
    ("Unicode", "unicode", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ("Unicode", "obtaining", "permission is hereby granted free of charge to any person obtaining a copy of data files"),
    ("Apache-1.0", "apache", f"{BSD_TEXT}{GAP}prior written permission of the apache group{BSD_END}"),
    ("Apache-1.1", "apache", f"{BSD_TEXT}{GAP}products derived from this software may not be called apache{BSD_END}"),
    ("OpenSSL", "openssl", f"{BSD_TEXT}{GAP}products derived from this software may not be called openssl{BSD_END}"),
    ("PHP-3.01", "php", f"{BSD_TEXT}{GAP}products derived from this software may not be called php{BSD_END}"),
    ("BSD-4-Clause", "advertising", f"{BSD_TEXT}{GAP}all advertising materials mentioning features or use of this software{BSD_END}"),
    ("BSD-3-Clause", "endorse", f"{BSD_TEXT}{GAP}endorse or promote products derived from{BSD_END}"),
    ("BSD-2-Clause", "redistribution", f"{BSD_TEXT}{GAP}redistributions in binary form must reproduce{BSD_END}"),
    ("BSD", "redistribution", BSD_TEXT),
    ("BSD", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("BSD", "redistributions", "redistributions in binary form must reproduce the above copyright notice"),
    ("BSD", "bsd", "use of this source code is governed by a bsd style license"),
    ("MIT", "mit", "use of this source code is governed by an mit style license"),
    ("curl", "fee", f"{ISC_TEXT} provided that{GAP}except as contained in this notice the name of a copyright holder"),
    ("ISC", "fee", f"{ISC_TEXT} provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "fee", f"{ISC_TEXT} the software is provided"),
    ("HPND", "documentation", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose"),
    ("PostgreSQL", "fee", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("NTP", "fee", "permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted"),
    ("Zlib", "misrepresented", "permission is granted to anyone to use this software for any purpose including commercial applications"
     f"{GAP}must not be misrepresented"),
    ("Zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("Zlib", "misrepresented", "altered source versions must be plainly marked as such and must not be misrepresented"),
    ("Unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("Unlicense", "compile", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("WTFPL", "fuck", "do what the fuck you want to public license"),
    ("Beerware", "stuff", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("FSFAP", "medium", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("Apache-2.0", "apache", "apache license version 2 0 january 2004"),
    ("Apache-2.0", "apache", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("Apache-2.0", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("Apache-2.0", "applicable", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("AGPL-3.0", "affero", "gnu affero general public license version 3 19 november 2007"),
    ("AGPL-3.0", "affero", f"under the terms of the gnu affero general public license{FSF}(?: either@3)?"),
    ("AGPL-3.0", "cooperation", "copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community"),
    ("LGPL-2.0", "library", "gnu library general public license version 2 june 1991"),
    ("LGPL-2.0", "library", f"under the terms of the gnu library general public license{FSF}(?: either@2)?"),
    ("LGPL-2.1", "lesser", "gnu lesser general public license version 2 1 february 1999"),
    ("LGPL-2.1", "lesser", f"under the terms of the gnu lesser general public license{FSF} either@2 1"),
    ("LGPL-2.1", "lesser", "under the terms of the gnu lesser general public license@2 1 as published by the free software foundation"),
    ("LGPL-2.1", "lesser", "this is the first released version of the lesser gpl"),
    ("LGPL-3.0", "lesser", "gnu lesser general public license version 3 29 june 2007"),
    ("LGPL-3.0", "lesser", f"under the terms of the gnu lesser general public license{FSF} either@3"),
    ("LGPL-3.0", "lesser", "under the terms of the gnu lesser general public license@3 as published by the free software foundation"),
    ("GPL-1.0", "general", "gnu general public license version 1 february 1989"),
    ("GPL-1.0", "general", f"under the terms of the gnu general public license{FSF} either@1"),
    ("GPL-2.0", "general", "gnu general public license version 2 june 1991"),
    ("GPL-2.0", "general", f"under the terms of the gnu general public license{FSF} either@2"),
    ("GPL-2.0", "general", f"under the terms of the gnu general public license{FSF}@2(?: of the license)?"),
    ("GPL-2.0", "general", "under the terms of the gnu general public license@2 as published by the free software foundation"),
    ("GPL-2.0", "guarantee", "general public license is intended to guarantee your freedom to share and change free software"),
    ("GPL-3.0", "general", "gnu general public license version 3 29 june 2007"),
    ("GPL-3.0", "general", f"under the terms of the gnu general public license{FSF} either@3"),
    ("GPL-3.0", "general", "under the terms of the gnu general public license@3 as published by the free software foundation"),
    ("GPL-3.0", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("GPL-3.0", "guarantee", "general public license is intended to guarantee your freedom to share and change all versions of a program"),
    ("GFDL-1.1", "documentation", "under the terms of the gnu free documentation license version 1 1"),
    ("GFDL-1.2", "documentation", "under the terms of the gnu free documentation license version 1 2"),
    ("GFDL-1.3", "documentation", "under the terms of the gnu free documentation license version 1 3"),
    ("MPL-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license@2 0"),
    ("MPL-2.0", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("MPL-1.0", "mozilla", "the contents of this file are subject to the mozilla public license@1 0"),
    ("MPL-1.1", "mozilla", "the contents of this file are subject to the mozilla public license@1 1"),
    ("NPL-1.1", "netscape", "the contents of this file are subject to the netscape public license@1 1"),
    ("EPL-1.0", "eclipse", "made available under the terms of the eclipse public license@1 0"),
    ("EPL-2.0", "eclipse", "made available under the terms of the eclipse public license@2 0"),
    ("EPL", "eclipse", "the accompanying program is provided under the terms of this eclipse public license"),
    ("CPL-1.0", "common", "the accompanying program is provided under the terms of this common public license"),
    ("IPL-1.0", "ibm", "the accompanying program is provided under the terms of this ibm public license"),
    ("CDDL", "common", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("EUPL-1.2", "eupl", "this european union public license the eupl applies to the work"),
    ("MS-PL", "microsoft", "microsoft public license ms pl this license governs use of the accompanying software"),
    ("MS-RL", "microsoft", "microsoft reciprocal license ms rl this license governs use of the accompanying software"),
    ("Artistic-1.0", "artistic", "the artistic license preamble the intent of this document is to state the conditions"),
    ("PSF-2.0", "python", "this license agreement is between the python software foundation psf and the individual or organization"),
    ("Ruby", "ruby", "ruby is copyrighted free software by yukihiro matsumoto"),
    ("W3C", "licensee", "by obtaining using and or copying this work you the licensee agree"),
    ("IJG", "jpeg", "this software is based in part on the work of the independent jpeg group"),
    ("LPPL", "latex", "this work may be distributed and or modified under the conditions of the latex project public license"),
    ("SSPL-1.0", "server", "server side public license version 1 october 16 2018"),
    ("BUSL-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
    ("Commons-Clause", "licensor", "the software is provided to you by the licensor under the license as defined below subject to the following condition"),
    ("CC0-1.0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("CC0-1.0", "waived", "waived all copyright and related or neighboring rights"),
    ("CC0-1.0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("CC-BY-NC-SA", "commons", f"{CC_BOUND} non ?commercial share ?alike"),
    ("CC-BY-NC-ND", "commons", f"{CC_BOUND} non ?commercial no ?deriv(?:ative)?s"),
    ("CC-BY-NC", "commons", f"{CC_BOUND} non ?commercial"),
    ("CC-BY-SA", "commons", f"{CC_BOUND} share ?alike"),
    ("CC-BY-ND", "commons", f"{CC_BOUND} no ?deriv(?:ative)?s"),
    ("CC-BY", "commons", CC_BOUND),
    ("CC", "commons", "the work as defined below is provided under the terms of this creative commons public license"),
)

#: Web addresses of licence texts.
ADDRESSES = (
    ("CC-BY-NC-SA", "creativecommons", "creativecommons org licenses by nc sa(?: [1-4] [05])?"),
    ("CC-BY-NC-ND", "creativecommons", "creativecommons org licenses by nc nd(?: [1-4] [05])?"),
    ("CC-BY-NC-ND", "creativecommons", "creativecommons org licenses by nd nc(?: [1-4] [05])?"),
    ("CC-BY-NC", "creativecommons", "creativecommons org licenses by nc(?: [1-4] [05])?"),
    ("CC-BY-SA", "creativecommons", "creativecommons org licenses by sa(?: [1-4] [05])?"),
    ("CC-BY-ND", "creativecommons", "creativecommons org licenses by nd(?: [1-4] [05])?"),
    ("CC-BY", "creativecommons", "creativecommons org licenses by(?: [1-4] [05])?"),
    ("CC0-1.0", "publicdomain", "creativecommons org publicdomain zero 1 0"),
    ("PDM-1.0", "publicdomain", "creativecommons org publicdomain mark 1 0"),
    ("AGPL-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("LGPL-2.1", "gnu", "gnu org licenses(?: old licenses)? lgpl 2 1"),
    ("LGPL-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("LGPL", "gnu", "gnu org licenses lgpl"),
    ("GPL-2.0", "gnu", "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("GPL-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("GPL", "gnu", "gnu org licenses gpl"),
    ("GFDL", "gnu", "gnu org licenses fdl(?: 1 [1-3])?"),
    ("Apache-2.0", "apache", "apache org licenses license 2 0"),
    ("Apache-1.1", "apache", "apache org licenses license 1 1"),
    ("ODbL-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ODC-By-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("PDDL-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("MIT", "opensource", "opensource org licenses? mit(?: license)?"),
    ("MIT-0", "opensource", "opensource org licenses? mit 0"),
    ("ISC", "opensource", "opensource org licenses? isc(?: license)?"),
    ("Apache-2.0", "opensource", "opensource org licenses? apache 2 0"),
    ("BSD-2-Clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("BSD-3-Clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("BSD", "opensource", "opensource org licenses? bsd license"),
    ("GPL-2.0", "opensource", "opensource org licenses? gpl 2 0"),
    ("GPL-3.0", "opensource", "opensource org licenses? gpl 3 0"),
    ("AGPL-3.0", "opensource", "opensource org licenses? agpl 3 0"),
    ("MPL-2.0", "opensource", "opensource org licenses? mpl 2 0"),
    ("EPL-2.0", "opensource", "opensource org licenses? epl 2 0"),
    ("Zlib", "opensource", "opensource org licenses? zlib(?: license)?"),
    ("Artistic-2.0", "opensource", "opensource org licenses? artistic(?: license)? 2 0"),
    ("OGL-UK-3.0", "nationalarchives", "nationalarchives gov uk doc open government license version 3"),
)

#: Full names, which no other word needs to introduce.
NAMES = (
    ("AGPL-3.0", "affero", "(?:gnu )?affero general public license(?:@3(?: 0)?)?"),
    ("LGPL-2.0", "library", "(?:gnu )?library general public license(?:@2(?: 0)?)?"),
    ("LGPL-2.1", "lesser", "(?:gnu )?lesser general public license@2 1"),
    ("LGPL-3.0", "lesser", "(?:gnu )?lesser general public license@3(?: 0)?"),
    ("LGPL", "lesser", "(?:gnu )?lesser general public license"),
    ("NGPL", "nethack", "nethack general public license"),
    ("GPL-1.0", "general", "(?:gnu )?general public license@1(?: 0)?"),
    ("GPL-2.0", "general", "(?:gnu )?general public license@2(?: 0)?"),
    ("GPL-3.0", "general", "(?:gnu )?general public license@3(?: 0)?"),
    ("GPL", "general", "(?:gnu )?general public license"),
    ("GFDL-1.1", "documentation", "(?:gnu )?free documentation license@1 1"),
    ("GFDL-1.2", "documentation", "(?:gnu )?free documentation license@1 2"),
    ("GFDL-1.3", "documentation", "(?:gnu )?free documentation license@1 3"),
    ("GFDL", "documentation", "(?:gnu )?free documentation license"),
    ("Apache-1.0", "apache", "apache(?: software)? license@1 0"),
    ("Apache-1.1", "apache", "apache(?: software)? license@1 1"),
    ("Apache-2.0", "apache", "apache(?: software)? license@2(?: 0)?"),
    ("Apache", "apache", "apache(?: software)? license"),
    ("MPL-1.0", "mozilla", "mozilla public license@1 0"),
    ("MPL-1.1", "mozilla", "mozilla public license@1 1"),
    ("MPL-2.0", "mozilla", "mozilla public license@2(?: 0)?"),
    ("MPL", "mozilla", "mozilla public license"),
    ("NPL", "netscape", "netscape public license(?:@1 [01])?"),
    ("EPL-1.0", "eclipse", "eclipse public license@1(?: 0)?"),
    ("EPL-2.0", "eclipse", "eclipse public license@2(?: 0)?"),
    ("EPL", "eclipse", "eclipse public license"),
    ("BSD-3-Clause", "eclipse", "eclipse distribution license(?:@1 0)?"),
    ("EUPL-1.1", "european", "european union public license@1 1"),
    ("EUPL-1.2", "european", "european union public license@1 2"),
    ("EUPL", "european", "european union public license"),
    ("CDDL-1.0", "distribution", "common development and distribution license@1 0"),
    ("CDDL-1.1", "distribution", "common development and distribution license@1 1"),
    ("CDDL", "distribution", "common development and distribution license"),
    ("CPAL-1.0", "attribution", "common public attribution license(?:@1 0)?"),
    ("CPL-1.0", "common", "common public license(?:@1 0)?"),
    ("IPL-1.0", "ibm", "ibm public license(?:@1 0)?"),
    ("AFL-3.0", "academic", "academic free license(?:@3 0)?"),
    ("APL-1.0", "adaptive", "adaptive public license(?:@1 0)?"),
    ("APSL-2.0", "apple", "apple public source license(?:@2 0)?"),
    ("AAL", "assurance", "attribution assurance license"),
    ("BSL-1.0", "boost", "boost software license(?:@1 0)?"),
    ("0BSD", "bsd", "(?:bsd zero clause|zero clause bsd) license"),
    ("BUSL-1.1", "business", "business source license(?:@1 1)?"),
    ("CECILL-2.1", "cecill", "cecill free software license agreement(?:@2 1)?"),
    ("CERN-OHL", "cern", "cern open hardware license(?:@[12](?: [0-2])?)?"),
    ("CATOSL-1.1", "associates", "computer associates trusted open source license(?:@1 1)?"),
    ("CUA-OPL-1.0", "cua", "cua office public license(?:@1 0)?"),
    ("ECL-2.0", "educational", "educational community license(?:@2 0)?"),
    ("EFL-2.0", "eiffel", "eiffel forum license(?:@2)?"),
    ("EUDatagrid", "datagrid", "eu datagrid software license"),
    ("Elastic-2.0", "elastic", "elastic license(?:@2(?: 0)?)?"),
    ("Frameworx-1.0", "frameworx", "frameworx(?: open)? license(?:@1 0)?"),
    ("FTL", "freetype", "freetype project license"),
    ("LAL-1.3", "art", "free art license(?:@1 3)?"),
    ("HPND", "historical", "historical permission notice and disclaimer"),
    ("Hippocratic", "hippocratic", "hippocratic license(?:@[1-3] [0-2])?"),
    ("ImageMagick", "imagemagick", "imagemagick license"),
    ("Info-ZIP", "info", "info zip license"),
    ("Intel", "intel", "intel open source license"),
    ("IPA", "ipa", "ipa font license(?:@1 0)?"),
    ("LPPL", "latex", "latex project public license(?:@1 [0-3]c?)?"),
    ("libpng", "libpng", "libpng license(?:@2)?"),
    ("LPL-1.02", "lucent", "lucent public license(?:@1 0(?:2)?)?"),
    ("MS-PL", "microsoft", "microsoft public license"),
    ("MS-RL", "microsoft", "microsoft reciprocal license"),
    ("MirOS", "miros", "miros license"),
    ("Motosoto", "motosoto", "motosoto open source license"),
    ("MulanPSL-2.0", "mulan", "mulan permissive software license(?:@2)?"),
    ("NASA-1.3", "nasa", "nasa open source (?:agreement|license)(?:@1 3)?"),
    ("NOKIA", "nokia", "nokia open source license"),
    ("NPOSL-3.0", "profit", "non profit open software license(?:@3 0)?"),
    ("OSL-3.0", "open", "open software license@3 0"),
    ("NCSA", "illinois", "university of illinois ncsa open source license"),
    ("ODbL-1.0", "database", "open(?: data commons open)? database license(?:@1 0)?"),
    ("ODC-By-1.0", "commons", "open data commons attribution license(?:@1 0)?"),
    ("PDDL-1.0", "dedication", "open data commons public domain dedication(?: and)? license(?:@1 0)?"),
    ("OGL-UK", "government", "open government license(?:@[1-3] 0)?"),
    ("OPL-1.0", "publication", "open publication license(?:@1 0)?"),
    ("OLDAP-2.8", "openldap", "openldap public license(?:@2 8)?"),
    ("OFL-1.1", "font", "(?:sil )?open font license(?:@1 1)?"),
    ("Parity", "parity", "parity public license(?:@[1-7] 0(?: 0)?)?"),
    ("PolyForm-Noncommercial", "polyform", "polyform noncommercial license(?:@?1 0 0)?"),
    ("Prosperity", "prosperity", "prosperity public license(?:@[1-3] 0(?: 0)?)?"),
    ("PSF-2.0", "python", "python software foundation license(?:@2)?"),
    ("QPL-1.0", "q", "q public license(?:@1 0)?"),
    ("RPSL-1.0", "realnetworks", "realnetworks public source license(?:@1 0)?"),
    ("RPL-1.5", "reciprocal", "reciprocal public license(?:@1 5)?"),
    ("RSCPL", "ricoh", "ricoh source code public license"),
    ("SSPL-1.0", "server", "server side public license(?:@1(?: 0)?)?"),
    ("Sleepycat", "sleepycat", "sleepycat license"),
    ("SISSL", "sun", "sun industry standards source license(?:@1 [12])?"),
    ("SPL-1.0", "sun", "sun public license(?:@1 0)?"),
    ("Watcom-1.0", "watcom", "sybase open watcom public license(?:@1 0)?"),
    ("UPL-1.0", "universal", "universal permissive license(?:@1 0)?"),
    ("VSL-1.0", "vovida", "vovida software license(?:@1 0)?"),
    ("W3C", "w3c", "w3c software(?: and document)? notice and license"),
    ("wxWindows", "wxwindows", "wxwindows library license(?:@3 1)?"),
    ("ZPL", "zope", "zope public license(?:@[12] [01])?"),
    ("BlueOak-1.0.0", "oak", "blue oak model license(?:@?1 0 0)?"),
    ("CDLA-Permissive", "community", "community data license agreement permissive(?:@[12] 0)?"),
    ("CDLA-Sharing", "community", "community data license agreement sharing(?:@1 0)?"),
    ("Llama-Community", "llama", "llama(?: [2-4](?: [0-9])?)? community license(?: agreement)?"),
    ("BigScience-RAIL", "bigscience", "bigscience(?: open)? rail(?: m)? license"),
)
