"""A small invented delivery covering every reject reason. All names, phones and policies are made up."""

F1 = "site001/person_20310101.txt"
F2 = "site001/person_20310102.txt"
LONG_DIAGNOSIS = "Chest pain with a very long narrative attached to it"  # 52 characters

PERSON = [
    (F1, 1, "P, Ada, Quell, 4, Rob Quell, +999 0000 000001, POL-1, Acme Cover, Varga, Asthma, 2031-1-1 08:00, 2031-1-3 10:00"),
    (F1, 2, "D,Ilse,Varga,,,,,,,,,,"),
    (F1, 3, "N, Nora, Öst,,,,,,,,,,,"),
    (F1, 4, "D,Ilse,VARGA,,,,,,,,,,"),
    (F1, 5, "X,Foo,Bar,,,,,,,,,,"),
    (F1, 6, "   "),
    (F1, 7, " P, Ada, Quéll, 5, Rob Quell, +999 0000 000001, POL-1, Acme Cover, Varga, Asthma, 2031-2-1 08:00, null"),
    (F1, 8, "P, Bea, Quell, 5, Rob Quell, +999 0000 000001, POL-1, Acme Cover, Varga, Asthma, 2031-3-1 08:00, null"),
    (F1, 9, "P, Cy, Moss, 7, Di Moss, +999 0000 000002, POL-2, Acme Cover, Nobody, Flu, 2031-1-5 09:00, 2031-1-6 09:00"),
    (F1, 10, "P, Cy, Moss, 7, Di Moss, +999 0000 000002, POL-2, Acme Cover, Öst, Flu, 2031-1-5 09:00, 2031-1-4 09:00"),
    (F1, 11, "P, Cy, Moss, 7, Di Moss, +999 0000 000002, POL-2, Acme Cover, Öst, Flu, 2031-1-5T09:00, null"),
    (F2, 1, "P, Cy, Moss, 7, Di Moss, +999 0000 000002, POL-2, Acme Cover, Ost, Flu, 2031-1-5 09:00, 2031-1-6 09:00\r"),
    (F2, 2, "P, Cy, Moss, 8, Di Moss, +999 0000 000002, POL-2, Acme Cover, Ost, Flu, 2031-1-5 09:00, 2031-1-6 09:00"),
    (F2, 3, "P, Cy, Moss, 7, Di Moss, +999 0000 000002, POL-2, Acme Cover, Ost"),
    (F2, 4, f"P, Eve, Lund, 9, Al Lund, +999 0000 000003, POL-3, Acme Cover, Varga, {LONG_DIAGNOSIS}, 2032-2-29 10:00, null"),
    (F2, 5, "P, Eve, Lund, 9, Al Lund, +999 0000 000003, POL-3, Acme Cover, Varga, Asthma, 2032-2-29 10:00, null"),
]
ASSIGN = [
    ("site001/assign_20310101.txt", 1, "Quell, Varga"),
    ("site001/assign_20310101.txt", 2, "quell,varga "),
    ("site001/assign_20310101.txt", 3, "Moss, Nobody"),
    ("site001/assign_20310101.txt", 4, "Ghost, Varga"),
    ("site001/assign_20310101.txt", 5, "Moss"),
    ("site001/assign_20310101.txt", 6, "Moss, Öst\r"),
]
TREAT = [
    ("site001/treat_20310101.txt", 1, "Quell, Varga, p, Spirometry, 2031-01-01 09:00"),
    ("site001/treat_20310101.txt", 2, "QUELL, Varga, P,  Spirometry, 2031-1-1 09:00"),
    ("site001/treat_20310101.txt", 3, "Moss, Öst, M, Oseltamivir, 2031/01/05 10:00"),
    ("site001/treat_20310101.txt", 4, "Moss, Öst, M, Oseltamivir, 2031-01-05"),
    ("site001/treat_20310101.txt", 5, "Moss, Öst, Q, Oseltamivir, 2031-01-05 10:00"),
    ("site001/treat_20310101.txt", 6, "Moss, Öst, M, Oseltamivir, 2031-01-05 10:00"),
    ("site001/treat_20310101.txt", 7, "Ghost, Öst, M, Oseltamivir, 2031-01-05 10:00"),
    ("site001/treat_20310101.txt", 8, "Moss, Nobody, M, Oseltamivir, 2031-01-05 10:00"),
]
