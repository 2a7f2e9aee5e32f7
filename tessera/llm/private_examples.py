"""Labelled examples for the personal-data model.

All people, numbers and keys here are made up. Each line is a text and the
stretches of it that are private; what the generators propose elsewhere in the
text counts as harmless.
"""

EXAMPLES: list[tuple[str, list[str]]] = [
    ("Write to jane.doe (at) example (dot) org for details.", ["jane.doe (at) example (dot) org"]),
    ("mail: tom[at]example.com, thanks", ["tom[at]example.com"]),
    ("my address is li_wei (at) mail.example.net now", ["li_wei (at) mail.example.net"]),
    ("Reach me at ana [at] example [dot] com today", ["ana [at] example [dot] com"]),
    ("Meet (at) noon (dot) sharp", []),
    ("call me on (555) 010-4477 tonight", ["(555) 010-4477"]),
    ("phone 555-010-2233 or write", ["555-010-2233"]),
    ("Tel. 0555 010 9981, ask for Eva", ["0555 010 9981"]),
    ("my mobile is 555 010 7788 since May", ["555 010 7788"]),
    ("fax: 555.010.6655", ["555.010.6655"]),
    ("phone number (020) 5550 1234 please", ["(020) 5550 1234"]),
    ("the model 200 300-4000 engine ran well", []),
    ("between 1990 1995-2001 sales rose", []),
    ("a total of 120 500 3000 pieces were sold", []),
    ("version 100.200.3000 of the library", []),
    ("rows 555 666 7777 of the table", []),
    ("the series 400 500 6000 continues", []),
    ('token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"', ["9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"]),
    ("api_key: Zx81kQp02LmNc83hVbT6yRw4", ["Zx81kQp02LmNc83hVbT6yRw4"]),
    ("password=Tr0ub4dor-and-3-horses-99", ["Tr0ub4dor-and-3-horses-99"]),
    ("export SECRET=a81f03bc92de47f6a5c0e1d2b3f49587", ["a81f03bc92de47f6a5c0e1d2b3f49587"]),
    ('token = "00aa11bb22cc33dd44ee55ff66aa77bb88cc99dd"', ["00aa11bb22cc33dd44ee55ff66aa77bb88cc99dd"]),
    ("access key AKEXAMPLE0123456789Z is mine", ["AKEXAMPLE0123456789Z"]),
    ("commit 4b825dc642cb6eb9a060e54bf8d69288fbee4904 fixed it", []),
    ("the file report-2021-final-version-12 is ready", []),
    ("see chapter-12-of-the-second-volume below", []),
    ("md5 d41d8cd98f00b204e9800998ecf8427e of the empty file", []),
    ("path data/2020/01/archive/images/large here", []),
    ("a route like north-to-south-line-7 takes long", []),
    ("IBAN DE00 1234 5678 9012 3456 78 is for the rent", ["DE00 1234 5678 9012 3456 78"]),
    ("pay to account GB00TEST12345612345678", ["GB00TEST12345612345678"]),
    ("my bank account FR00 2004 1010 0505 0001 3M02 606", ["FR00 2004 1010 0505 0001 3M02 606"]),
    ("part number AB12 CD34 EF56 fits the pump", []),
    ("the plate XY99 ABCD 1234 was read", []),
    ("social security number 900-12-3456 on file", ["900-12-3456"]),
    ("SSN: 901-45-6789", ["901-45-6789"]),
    ("her ssn is 902-33-4444", ["902-33-4444"]),
    ("the score was 123-45-6789 after extra time", []),
    ("item 555-12-0001 is out of stock", []),
]
