"""Stop word lists for the languages supported by the corpus tools."""

STOP_WORDS = {
    "en": frozenset(
        "a an and are as at be but by for from had has have in is it not of on or that the their "
        "they this to was were which will with".split()
    ),
    "de": frozenset(
        "als auch auf aus bei das dem den der des die ein eine einen für hat im in ist mit nach "
        "nicht sich sie sind und von war wird zu".split()
    ),
    "es": frozenset(
        "al como con de del el en es la las lo los más no para pero por que se su sus un una "
        "y".split()
    ),
    "fr": frozenset(
        "au aux avec ce dans de des du en est et il la le les mais ne par pas pour que qui sont "
        "sur un une à".split()
    ),
}
