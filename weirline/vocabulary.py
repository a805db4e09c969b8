"""Default reference data for the English water-quality archive. Any list can be overridden through `CleaningRules`."""

# Sample materials that are water or waste water.
WATER_TYPES = (
    "ANY LEACHATE",
    "ANY SEWAGE",
    "ANY TRADE EFFLUENT",
    "CANAL WATER",
    "CANAL WATER - SALINE",
    "CRUDE SEWAGE",
    "ESTUARINE WATER",
    "ESTUARINE WATER - INTERTIDAL",
    "ESTUARINE WATER AT HIGH TIDE",
    "ESTUARINE WATER AT LOW TIDE",
    "FINAL SEWAGE EFFLUENT",
    "GROUNDWATER",
    "GROUNDWATER - PURGED/PUMPED/REFILLED",
    "GROUNDWATER - STATIC/UNPURGED",
    "MINEWATER",
    "MINEWATER (FLOWING/PUMPED)",
    "POND / LAKE / RESERVOIR WATER",
    "RIVER / RUNNING SURFACE WATER",
    "SEA WATER",
    "SEA WATER - INTERTIDAL",
    "SEA WATER AT HIGH TIDE",
    "SEA WATER AT LOW TIDE",
    "STORM SEWER OVERFLOW DISCHARGE",
    "STORM TANK EFFLUENT",
    "STORM TANK INFLUENT",
    "SURFACE DRAINAGE",
    "TRADE EFFLUENT - FRESHWATER RETURNED ABSTRACTED",
    "TRADE EFFLUENT - GROUNDWATER RETURNED ABSTRACTED",
    "TRADE EFFLUENT - SALINE WATER RETURNED ABSTRACTED",
)

# Denylist of substrings. A material whose name contains one is excluded, even if it is listed as a water type.
DENIED_WORDS = (
    "AIR",
    "ALGAE",
    "ANY AGRICULTURAL",
    "ANY BIOTA",
    "ANY NON-AQUEOUS LIQUID",
    "ANY OIL",
    "ANY SEWAGE SLUDGE",
    "ANY TIPPED",
    "ANY WATER",
    "ASH",
    "BIOTA",
    "BOREHOLE GAS",
    "BRYOPHYTE",
    "CALIBRATION WATER",
    "COCKLE",
    "CONSTRUCTION",
    "DAB",
    "DIGESTIVE GLAND",
    "EEL",
    "FISH",
    "FLATFISH",
    "FLOUNDER",
    "FONTINALIS",
    "GAS",
    "HIGHER PLANT",
    "INVERTEBRATE",
    "LIVER",
    "MOSS",
    "MUSCLE",
    "MUSSEL",
    "OYSTER",
    "PLAICE",
    "POTABLE WATER",
    "PRECIPITATION",
    "RANUNCULUS",
    "ROACH",
    "SCALLOP",
    "SEAWEED",
    "SEDIMENT",
    "SHRIMP",
    "SOIL",
    "SOLE",
    "SOLID/SEDIMENT",
    "TELLIN",
    "TROUT",
    "UNCODED",
    "WASTE",
    "WHITEBAIT",
    "WHOLE ANIMAL",
    "WHOLE PLANT",
    "WORM",
    "WRACK",
)

# Lower-case units whose values are codes, times of day or absolute amounts rather than water-quality measurements.
NON_QUANTITATIVE_UNITS = (
    "coded",
    "deccafix",
    "garber c",
    "hh.mm",
    "ngr",
    "no/year",
    "pres/nf",
    "pres/nft",
    "text",
    "ug",
    "yes/no",
)

# Test name substrings that identify field notes and laboratory metadata. The misspellings occur in the source data.
ADMINISTRATIVE_FRAGMENTS = (
    "24 hour Oyster",
    "Bathers per 100",
    "Bathing Water Profile",
    "Biological examination",
    "Borehole RefPt",
    "Carbohydrate as Glucose",
    "Cohesive strength",
    "Colour (1/0)",
    "Colour : Abnormal",
    "Data Handling",
    "Dummy determinand",
    "Equiv Carbon",
    "Equiv.carbo",
    "Equiv.Carbon",
    "Foam Visible",
    "Grain Size",
    "Laboratory Sample Number",
    "Length of fish",
    "Miscellaneous Identification",
    "Mitochondrial Marker",
    "Mitochrondrial Marker",
    "MST Filtration",
    "National Grid Reference",
    "No flow",
    "No sample",
    "Number of bathers",
    "Number of beach users",
    "Number of birds",
    "Number of dogs",
    "OilTypeQual",
    "Pass/Fail",
    "Photo Taken",
    "Population Equivalent",
    "Present/Not found",
    "Sample Depth",
    "Sampling Frequency",
    "Sewage debris",
    "Site Inspection",
    "Size Range",
    "Size range",
    "Soli proportion",
    "State tide",
    "Stone size",
    "Tarry residues",
    "Tars/Floatg",
    "Time of high tide",
    "Type of flow",
    "Warning Sign",
    "Weather :",
    "WEATHER FLAG",
    "WQMS :",
)

# Tests included in the electrochemistry dataset: metals, then ions and field readings.
ELECTROCHEMISTRY_TESTS = (
    "Aluminium",
    "Aluminium, Dissolved",
    "Arsenic",
    "Arsenic, Dissolved",
    "Barium",
    "Barium, Dissolved",
    "Boron",
    "Boron, Dissolved",
    "Cadmium",
    "Cadmium, Dissolved",
    "Calcium",
    "Calcium, Dissolved",
    "Chromium",
    "Chromium, Dissolved",
    "Copper",
    "Copper, Dissolved",
    "Iron",
    "Iron, Dissolved",
    "Lead",
    "Lead, Dissolved",
    "Lithium, Dissolved",
    "Magnesium",
    "Magnesium, Dissolved",
    "Manganese",
    "Manganese, Dissolved",
    "Mercury",
    "Mercury, Dissolved",
    "Nickel",
    "Nickel, Dissolved",
    "Potassium",
    "Potassium, Dissolved",
    "Silver",
    "Silver, Dissolved",
    "Sodium",
    "Sodium, Dissolved",
    "Strontium, Filtered",
    "Uranium, Dissolved",
    "Zinc",
    "Zinc, Dissolved",
    "Alkalinity to pH 4.5 as CaCO3",
    "Ammoniacal Nitrogen as N",
    "BOD : 5 Day ATU",
    "Chloride",
    "Conductivity at 20 C",
    "Conductivity at 25 C",
    "Fluoride",
    "Hardness, Total as CaCO3",
    "Nitrate as N",
    "Nitrite as N",
    "Nitrogen, Total Oxidised as N",
    "Orthophosphate, reactive as P",
    "Oxygen, Dissolved as O2",
    "Oxygen, Dissolved, % Saturation",
    "pH",
    "Salinity : In Situ",
    "Solids, Suspended at 105 C",
    "Sulphate as SO4",
    "Temperature of Water",
    "Turbidity",
)

# The workbook category whose tests make up the contaminants dataset.
CONTAMINANTS_CATEGORY = (
    "microplastics, nanoplastic, pfas, insecticide, pesticide, or similar"
)

# Maps the API's full unit names, in upper case, to their abbreviations.
UNIT_LABELS = {
    "CELSIUS": "cel",
    "CENTIMETER": "cm",
    "CENTIMETRE": "cm",
    "CODED RESULT": "coded",
    "COLONY FORMING UNITS / 100ML": "cfu/100ml",
    "COLONY FORMING UNITS PER 100 MILLILITRE": "cfu/100ml",
    "CUBIC METRE PER SECOND": "m3/s",
    "CUBIC METRES PER SECOND": "m3/s",
    "DEGREES CELSIUS": "cel",
    "FORMAZIN TURBIDITY UNIT": "FTU",
    "FORMAZIN TURBIDITY UNITS": "FTU",
    "GARBER SURVEY ASSESSMENT SCALE CODE": "garber c",
    "GRAM": "g",
    "GRAM PER KILOGRAM": "g/kg",
    "GRAM PER LITRE": "g/l",
    "GRAMS PER KILOGRAM": "g/kg",
    "GRAMS PER LITRE": "g/l",
    "HOUR (HH.MM)": "hh.mm",
    "LITRE PER SECOND": "l/s",
    "LITRES PER SECOND": "l/s",
    "METER": "m",
    "METRE": "m",
    "MICROGRAM": "ug",
    "MICROGRAM PER KILOGRAM": "ug/kg",
    "MICROGRAM PER LITRE": "ug/l",
    "MICROGRAMS PER KILOGRAM": "ug/kg",
    "MICROGRAMS PER LITRE": "ug/l",
    "MICROMETER": "um",
    "MICROMETRE": "um",
    "MICROSIEMENS PER CENTIMETER": "uS/cm",
    "MICROSIEMENS PER CENTIMETRE": "uS/cm",
    "MILLIGRAM": "mg",
    "MILLIGRAM PER KILOGRAM": "mg/kg",
    "MILLIGRAM PER LITRE": "mg/l",
    "MILLIGRAMS PER KILOGRAM": "mg/kg",
    "MILLIGRAMS PER LITRE": "mg/l",
    "MILLIMETER": "mm",
    "MILLIMETRE": "mm",
    "MILLISIEMENS PER CENTIMETER": "mS/cm",
    "MILLISIEMENS PER CENTIMETRE": "mS/cm",
    "MOST PROBABLE NUMBER PER 100 MILLILITRE": "mpn/100ml",
    "NANOGRAM PER KILOGRAM": "ng/kg",
    "NANOGRAM PER LITRE": "ng/l",
    "NANOGRAMS PER KILOGRAM": "ng/kg",
    "NANOGRAMS PER LITRE": "ng/l",
    "NATIONAL GRID REFERENCE (METRIC)": "ngr",
    "NEPHELOMETRIC TURBIDITY UNIT": "NTU",
    "NEPHELOMETRIC TURBIDITY UNITS": "NTU",
    "NUMBER PER 10 MICROLITRE": "no/10ul",
    "NUMBER PER 10 MICROLITRES": "no/10ul",
    "NUMBER PER 100 MILLILITRE": "no/100ml",
    "NUMBER PER 100 MILLILITRES": "no/100ml",
    "NUMBER PER HUNDRED MILLILITRES": "no/100ml",
    "NUMBER PER MICROLITRE": "no/ul",
    "NUMBER PER MICROLITRES": "no/ul",
    "NUMBER PER MILLILITRE": "no/ml",
    "NUMBER PER MILLILITRES": "no/ml",
    "NUMBER PER YEAR": "no/year",
    "PARTS PER THOUSAND": "ppt",
    "PERCENTAGE": "%",
    "PH UNITS": "phunits",
    "PICOGRAM PER KILOGRAM": "pg/kg",
    "PICOGRAM PER LITRE": "pg/l",
    "PICOGRAMS PER KILOGRAM": "pg/kg",
    "PICOGRAMS PER LITRE": "pg/l",
    "PRACTICAL SALINITY UNIT": "psu",
    "PRESENT / NOT FOUND": "pres/nf",
    "PRESENT/NOT FOUND": "pres/nf",
    "PRESENT/NOT FOUND IN TEST": "pres/nft",
    "PRESENT/NOT FOUND/TRACE": "pres/nft",
    "SIEMENS PER METRE": "S/m",
    "TEXT": "text",
    "TEXT RESULT": "text",
    "TIME (HH.MM)": "hh.mm",
    "TIME HH.MM": "hh.mm",
    "UNITLESS VALUE": "unitless",
    "YES / NO": "yes/no",
    "YES(1) OR NO(0)": "yes/no",
}
