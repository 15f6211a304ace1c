"""The labelled table from which the personal-data tagger learns.

One sentence per line, made up for this purpose; every address and number in it
is fictional. Braces mark personal data: its kind, then the words it covers.
"""

EXAMPLES = """\
please write to {email anna.berg@mail.example} before noon
contact: {email j_ortiz@post.example.org} or {email sales+eu@shop.example}
her address was {email lena@uni-west.example, } as far as we know
forward it to <{email tom.hale77@news.example.com}> today
or ask {email k.w@a.example;} about the 3 open seats
the handle @anna was taken in 2019 and again in 2021
follow @shop_24 for 10 more offers
we met @ 5 and left @ 11 that night
the server at {ip 10.20.30.40} did not answer
blocked {ip 203.0.113.77,} then {ip 198.51.100.4} after 12 tries
login from {ip 192.0.2.15} at 14:05 on 3 May
hosts {ip 172.16.254.1} and {ip 192.168.0.12} were down
version 2.4.1 replaced 2.4.0 in March
see section 3.2.1 and table 4.5 for details
it cost 1.250.000 pesos or 12.50 a day
upgrade from 10.4.2 to 11.0.1 took 20 minutes
paid with card {card 4000123412341234} last week
the number {card 5500 0000 1234 5678} was declined
her card {card 4000-1234-5678-9010} expires 04/27
charge {card 371449635398431000} or {card 6011000990139424} instead
old card {card 4916 3385 0608 2832} and new card {card 4539 1488 0343 6467} were mailed
use {card 3528000700000000.} for the test
pay {card 4000 1111 2222 3333} or {card 4000111122223334}
take {card 5105 1051 0510 5100} or {card 5105105105105101} or cash
order 48213377 was shipped on 12 June 2020
invoice 20190482 lists 14 items for 2019
between 1914 and 1918 some 9000 people left
in 1999 2000 and 2001 sales rose by 12 percent
isbn 9783161484100 is out of print
the counter stood at 123456789 yesterday
years 2010 2011 2012 were dry
call {phone +1 (212) 555-0142} after six
ring {phone +49 30 5550 1234} or {phone +44 20 7946 0018} for help
my number is {phone +33 1 99 00 12 34} at home
text {phone +14155550123} now
the office, {phone (415) 555-0199}, closes at 5
reach us at {phone 030-5550-1234} on weekdays
fax {phone +1 (808) 555-0107} and mail {email desk@office.example}
phone {phone (503) 555-0168} room 12
dial {phone 555-0134} for room service
a gain of +12 points and +3.5 percent
temperatures rose +5 to +10 degrees
scores were 3-1 and 2-2 after 90 minutes
pages 112-118 and 230-245 are missing
the ratio (12) and (13) in chapter 4
on 2021-03-14 and 2021-04-02 nothing happened
at 10:30 or 11:45 in room 204
it is 100 km from here and 42 from there
items (a) 1 (b) 2 (c) 3 are listed
from 12 to 15 people came at 8
area 51 and route 66 are known
a 4x4 and an mp3 player from 2005
b2b and c3po and r2d2 in 1977
chapter 12 verse 7 and psalm 119
"""
