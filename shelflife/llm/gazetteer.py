"""Word lists for detecting personally identifiable information (PII). All entries are lowercase."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Gazetteer:
    """Space-separated word lists. The defaults are short; override them to suit your corpus."""

    # Common given names and surnames in English, Spanish, French and German.
    given_names: str = (
        "james john robert michael william david richard joseph thomas charles daniel matthew paul peter "
        "mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emily emma anna alice jane "
        "josé juan carlos antonio manuel francisco luis miguel maría maria carmen isabel laura lucía "
        "jean pierre michel philippe alain nicolas jacques marie nathalie isabelle sylvie catherine sophie "
        "hans klaus wolfgang jürgen stefan andreas ursula monika petra sabine claudia"
    )
    surnames: str = (
        "smith johnson williams brown jones miller davis wilson anderson taylor moore jackson thompson clark "
        "garcía garcia rodríguez rodriguez gonzález fernández lópez martínez sánchez pérez gómez hernández "
        "martin bernard dubois durand leroy moreau lefebvre fournier dupont "
        "müller schmidt schneider fischer weber meyer wagner becker schulz hoffmann"
    )
    # Non-name words that can start a capitalised phrase, and suffixes of place or organisation names.
    openers: str = (
        "the this that an and or of in on at by for with from to as is are was be it new north south east west "
        "el la los las un una de del en con por para le les une des du et der die das ein eine und mit von"
    )
    institutions: str = (
        "inc ltd gmbh company group bank university college institute foundation license city river park"
    )
    street_types: str = "street st avenue ave road rd boulevard blvd lane drive"
    # Role-based mailboxes, common top-level domains (TLDs), and file extensions that can be mistaken for TLDs.
    role_mailboxes: str = (
        "noreply info support admin sales contact webmaster postmaster git"
    )
    domains: str = "com org net edu gov io uk de fr es it nl eu ca au"
    file_types: str = "png jpg jpeg gif svg webp css js"
    # Leading context words and trailing units that indicate a number is not PII.
    impersonal_cues: str = (
        "version release build order invoice isbn issn doi serial part model section sku"
    )
    units: str = "kg km mm cm mb gb hz mhz px bytes usd eur"
    # Verbs that follow a person's name.
    speech_verbs: str = (
        "said says wrote writes asked told replied dijo escribió dit écrit sagte schrieb"
    )
