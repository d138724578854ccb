"""Labelled URLs from which the URL classifier learns.

Bad are hosts and paths of gambling, pornography, pill and replica shops, quick
loans, cracked software, advert servers and the like; good are those of ordinary sites, among them
ones that merely look alike (``alphabet``, ``essex``, ``caterpillar``). Both kinds
come in English, German, French and Spanish. Every name stands under each
top-level domain and with each path language, so neither tells good from bad. The
labels are judgements of the names alone; no filter rule takes part in them.
"""

from __future__ import annotations

DOMAINS = ("com", "net", "org", "info", "example.com", "example.net", "example.org", "de", "fr", "es")
LANGUAGES = ("en", "de", "fr", "es")
PREFIXES = ("", "www.", "m.", "blog.")
ENDS = ("", "/", ".html")

GOOD_HOSTS = """
alphabet betterhomes essex-council middlesex caterpillar pillar-books spillover adult-education slotcar-club pharmacology
diabetes-help tibet-travel elizabeth-school analytics assessment sextant-sailing creditable loanword-dictionary winter-sports
windows-help pokerwork-crafts hotel-guide escorial therapist cheapside-history liverpool shoreline maturity-model gamete-biology
morningpost dailyherald science-review cityhall library museum university kindergarten weather-report gardening recipes
cooking-school mountain-hiking bicycle-repair railway-history local-news parliament hospital dentist physics-notes
mathematics chemistry-lab biology-class astronomy stonework carpentry knitting photography painting orchestra theatre
football-club chess-club swimming athletics open-source developer-notes database-tips python-guide network-admin
translation grammar bookshop publisher furniture hardware-store bakery restaurant farmers-market fishing sailing
travel-diary airport-info lighthouse harbour river-watch forest-trust wildlife birdwatching climate energy-saving
insurance-law tax-office job-centre charity community parenting nutrition fitness yoga-studio running-group northern-star
theatre-tickets thesaurus motherhood-support northern-lights shoemaker watchmaker-tools clocktower jewellery-design
garden-centre pottery-studio candle-making wool-shop toy-museum kite-festival sailing-school canoe-trips mountain-rescue
downloads crossroads race-track railtrack trackside-cafe salads beads-and-yarn headstart roadside
water-supply village-hall green-energy old-town blue-bridge red-cross white-house-tours black-forest silver-lake golden-gate
island-ferry summer-camp winter-market spring-festival autumn-leaves morning-coffee evening-post night-sky sunday-times
children-books family-doctor grandmother-kitchen brother-printers sister-cities neighbours friends-of-earth people-search
company-register business-daily market-research industry-week trade-union bank-holiday accounting finance-ministry pension
letter-writing paper-craft printing-press radio-waves television-history computer-museum software-engineering internet-archive
engine-repair motor-show car-parts bus-timetable train-station tram-lines bridge-building road-safety street-art
house-plans window-frames kitchen-tiles wooden-floors roof-tiles plumbing electrician architecture interior-design
apple-orchard potato-farm cheese-makers wine-region tea-house bread-oven honey-bees horse-riding dog-training cat-rescue
language-course grammar-school student-union teacher-training exam-results research-institute laboratory conference
court-records police-station fire-brigade army-museum navy-records election-results constitution human-rights refugee-aid
history-of-art medieval-castle roman-roads ancient-greece world-heritage folk-songs jazz-club piano-lessons violin-makers
poetry-corner short-stories novel-ideas comic-strips puzzle-page crossword board-games model-trains stamp-collecting
zeitung nachrichten wetterdienst stadtverwaltung buecherei hochschule gartenfreunde kochrezepte wanderwege feuerwehr
rathaus krankenhaus schwimmbad fahrradladen buchhandlung kirchengemeinde landwirtschaft verkehrsverbund volkshochschule
heimatverein sportverein handwerk schreinerei apothekenmuseum tierarzt eisenbahn alphabetisierung wettervorhersage
actualites mairie bibliotheque universite jardinage recettes randonnee meteo musee cinema-quartier boulangerie
mediatheque gare-routiere piscine-municipale librairie conservatoire agriculture assurance-maladie
ecole-primaire histoire-locale parisien visite-paris sante-publique
noticias ayuntamiento biblioteca universidad jardineria recetas senderismo tiempo-hoy museo-arte panaderia colegio
ferrocarril libreria piscina-municipal agricultura parroquia ayuda-escolar periodico
historia-local apuntes deportes salud-publica
""".split()

BAD_HOSTS = """
casino casino-royal online-casino mega-casino casino-bonus casino24 best-casinos vegas-slots free-slots slots-jackpot slot-machines
jackpot-spin poker-cash pokerstars-bonus roulette-live blackjack-win bet-now sports-bets bets365 live-bets betting-tips easybet
bigbet lucky-bets gamble-online gambling-win win-money lotto-win
porn free-porn pornvideos xxx-tube xxx-videos sex-cams sexchat live-sex hot-sex adult-cams adult-videos adult-dating adults-only
nude-girls naked-teens milf-tube escort-girls escorts-vip hookup-tonight erotic-xxx hentai-xxx webcam-girls x-rated
cheap-viagra viagra-shop buy-cialis cialis-online pills-online diet-pills buy-pills pillshop cheap-meds meds-without-prescription
no-prescription-pharmacy steroids-shop buy-xanax tramadol-online cheap-cigarettes
replica-watches fake-rolex replica-handbags cheap-jerseys payday-loans quick-loans instant-loan fast-cash-loan easy-credit-now
get-rich-quick crypto-doubler free-bitcoin make-money-fast miracle-weightloss free-iphone-winner prize-winner
warez cracked-software keygen-crack serial-keys free-torrents movie-torrent pirated-movies buy-followers cheap-backlinks
essay-for-sale account-verify-login free-movies-stream
lucky-spin bingo-bonus baccarat-live craps-online scratch-cards-win poker-tournament-cash highroller-club betting-odds bookmaker-bonus
sexy-singles sex-toys porno-tube xxx-movies strip-cams nude-cams fetish-videos adult-chat swingers-club onlyfans-leaks
cialis-shop generic-viagra weightloss-pills fat-burner-pills hair-loss-miracle penis-enlargement testosterone-boost cheap-steroids
replica-bags fake-watches counterfeit-shoes fake-passport buy-diploma payday-cash bad-credit-loans no-credit-check-loan
crypto-giveaway bitcoin-profit forex-millionaire binary-options-profit free-giftcard win-iphone lottery-winner claim-prize
crack-serial keygen-download torrent-movies warez-downloads hacked-accounts buy-likes cheap-followers spam-mailer
ads adserver ad-server ads-network popup-ads click-ads ads-click ad-tracker click-tracker banner-ads
spielautomaten sportwetten wetten-bonus gluecksspiel casino-spielen potenzmittel viagra-kaufen sexkontakte pornofilme
sofortkredit kredit-ohne-schufa
paris-sportifs casino-en-ligne machines-a-sous pilules-minceur rencontre-sexe porno-gratuit credit-rapide
apuestas apuestas-deportivas tragaperras casino-en-linea pastillas-baratas sexo-gratis videos-porno prestamos-rapidos
""".split()

GOOD_PATHS = """
news sports science/article travel/guide recipes/soup about contact blog/post docs/install wiki/history category/books
garten/tipps politik/inland kultur/musik cuisine/recette economie culture/livres deportes/futbol cultura/cine salud/consejos
""".split()

BAD_PATHS = """
casino/bonus online-casino free-slots poker/cash betting/odds sports-bets porn/videos xxx/free sex-cams adult/cams nude-girls
buy-viagra cheap-pills cialis/order replica-watches payday-loans keygen crack-download free-bitcoin escorts
sportwetten spielautomaten potenzmittel pornofilme paris-sportifs porno-gratuit machines-a-sous apuestas tragaperras sexo-gratis
""".split()


def labelled_urls(good: list[str] = GOOD_HOSTS, bad: list[str] = BAD_HOSTS) -> tuple[list[str], list[bool]]:
    """URLs as ``host path`` and whether each is bad, for the given names of hosts."""
    urls, blocked = [], []

    def add(name: str, folder: str, n: int, label: bool) -> None:
        number = (n * 7919 + 13) % 40_000
        for i, domain in enumerate(DOMAINS):
            lang, prefix, end = LANGUAGES[(n + i) % 4], PREFIXES[(n // 4 + i) % 4], ENDS[(n + i) % 3]
            urls.append(f"{prefix}{name}.{domain} /{lang}/{folder}{number + i * 997}{end}")
            blocked.append(label)

    for names, label in ((good, False), (bad, True)):
        for n, name in enumerate(names):
            add(name, "", n, label)
    for paths, label in ((GOOD_PATHS, False), (BAD_PATHS, True)):
        for n, path in enumerate(paths):
            add(good[n * 5 % len(good)], path + "/", n, label)
    return urls, blocked
