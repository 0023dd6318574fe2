"""Wording of common licences and licence notices, as templates.

``[[...]]`` may be missing, and ``<<name 1-20>>`` stands for 1 to 20 words of any
kind, such as the holder of the rights.  All other wording is mandatory.
"""

# The wordings that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_AS_IS = """is provided by <<holder 1-20>> as is and any express or implied warranties including but not
limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no
event shall <<holder 1-20>> be liable for any direct indirect incidental special exemplary or consequential damages
including but not limited to procurement of substitute goods or services loss of use data or profits or business
interruption however caused and on any theory of liability whether in contract strict liability or tort including
negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of
such damage"""

_REDISTRIBUTION = """redistribution and use in source and binary forms with or without modification are permitted
provided that the following conditions are met [[1]] redistributions of source code must retain the above copyright
notice this list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the
above copyright notice this list of conditions and the following disclaimer in the documentation and or other
materials provided with the distribution"""

TEMPLATES = [
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [[including the next paragraph]] shall be included in
        all copies or substantial portions of the software the software is provided as is without warranty of any
        kind express or implied including but not limited to the warranties of merchantability fitness for a
        particular purpose and noninfringement in no event shall <<holder 1-20>> be liable for any claim damages or
        other liability whether in an action of contract tort or otherwise arising from out of or in connection with
        the software or the use or other dealings in the software"""),
    ("isc", """permission to use copy modify and [[or]] distribute this software for any purpose with or without fee
        is hereby granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and <<holder 1-20>> disclaims all warranties with regard to this software
        including all implied warranties of merchantability and fitness in no event shall <<holder 1-20>> be liable
        for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use
        data or profits whether in an action of contract negligence or other tortious action arising out of or in
        connection with the use or performance of this software"""),
    ("bsd-2", f"{_REDISTRIBUTION} this software {_AS_IS}"),
    ("bsd-3", f"""{_REDISTRIBUTION} [[3]] neither the name of <<holder 1-20>> nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission this
        software {_AS_IS}"""),
    ("mit", "[[released]] [[distributed]] [[licensed]] under the [[terms of the]] mit license"),
    ("apache-2", "[[licensed]] under the [[terms of the]] apache license [[version]] 2 [[0]]"),
    ("gpl-2", """under [[the terms of]] the gnu general public license [[as published by the free software foundation]]
        [[either]] version 2 [[of the license]] [[or at your option any later version]]"""),
    ("gpl-3", """under [[the terms of]] the gnu general public license [[as published by the free software foundation]]
        [[either]] version 3 [[of the license]] [[or at your option any later version]]"""),
    ("lgpl-3", """under [[the terms of]] the gnu lesser general public license [[as published by the free software
        foundation]] [[either]] version 3 [[of the license]] [[or at your option any later version]]"""),
    ("mpl-2", "subject to the terms of the mozilla public license [[v]] [[version]] 2 0"),
    ("cc-by", "under [[a]] [[the]] creative commons attribution [[<<version 2-2>>]] [[international]] license"),
    ("cc-by-sa", "creative commons attribution sharealike [[<<version 2-2>>]] [[international]] license"),
    ("cc-by-nc", "creative commons attribution noncommercial [[<<version 2-2>>]] [[international]] license"),
    ("cc-by-sa", "[[licensed]] under cc by sa [[<<version 2-2>>]]"),
]
