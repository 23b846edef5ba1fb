"""Standard terms for series descriptions, each with its abbreviations and translations."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps facet -> meaning -> comma-separated synonyms. A term may have multiple words and multiple meanings.
VOCABULARY = {
    "level": {
        "Cervical": "cervical spine, C-spine, columna cervical, coluna cervical, HWS",
        "Thoracic": "thoracic spine, T-spine, columna dorsal, coluna torácica, BWS",
        "Lumbar": "lumbar, lombar, L-spine, LWS",
    },
    "region": {
        "Head": "head, cabeza, cabeça, Kopf, tête",
        "Brain": "brain, cerebro, cerebral, encéfalo, Gehirn, cerveau",
        "Skull": "skull, cráneo, crânio, cranium, Schädel",
        "Neck": "neck, cuello, pescoço, Hals",
        "Shoulder": "shoulder, hombro, ombro, Schulter, épaule",
        "Chest": "chest, thorax, tórax",
        "Lung": "lung, pulmón, pulmão, Lunge, poumon",
        "Mediastinum": "mediastinum, mediastino",
        "Heart": "heart, cardiac, cardíaco, corazón, Herz, coeur",
        "Aorta": "aorta, aortic",
        "Abdomen": "abdomen, abd, abdo, abdominal",
        "Liver": "liver, hígado, fígado, Leber, foie",
        "Pelvis": "pelvis, Becken, bassin",
        "Spine": "spine, vertebrae, columna, coluna, rachis, cervical spine, C-spine, columna cervical, "
        "coluna cervical, HWS, thoracic spine, T-spine, columna dorsal, coluna torácica, BWS, L-spine, LWS",
        "Hip": "hip, femoral head, femoral neck, cadera, cuello femoral, Hüfte, hanche",
        "Femur": "femur, femoral",
        "Knee": "knee, rodilla, joelho, Knie, genou",
    },
    "side": {
        "left": "left, LT, izquierda, izquierdo, esquerda, esquerdo, links, gauche",
        "right": "right, derecha, derecho, direita, direito, rechts, droit, droite",
        "both": "bilateral, beidseits",
    },
    "technique": {
        "Scout": "scout, topogram, topo, localizer, localizador, scanogram, surview",
        "Dose report": "dose report, dose summary, informe de dosis, resumen de dosis",
        "Treatment plan": "RT plan, treatment plan",
        "Calibration": "phantom, calibration",
        "Density rods": "density rods",
        "Water": "water",
        "Resolution": "resolution",
        "Calcium": "calcium, calcio",
        "Angiography": "angiography, angio, angiografía, CTA, MRA",
        "Density": "density, densidad, densitometry, BMD",
        "Bone": "bone, hueso, osso, Knochen",
        "Fat": "fat, grasa, gordura",
        "T1": "T1, T1w",
        "T2": "T2, T2w",
        "T2*": "T2*, T2 star, T2star",
        "PD": "PD, PDw, proton density",
        "Spin echo": "spin echo",
        "FLAIR": "FLAIR",
        "Diffusion": "diffusion, DWI",
        "3D": "3D",
        "Volume": "volume, vol",
        "Gated": "gated, gating, ECG",
        "Reformat": "reformat, ref, MPR",
    },
    "plane": {
        "Axial": "axial, ax, tra, transverse, transversal",
        "Coronal": "coronal, cor",
        "Sagittal": "sagittal, sag",
    },
    "contrast": {
        "with": "with contrast, w/ contrast, post contrast, contrast enhanced, con contraste, com contraste, "
        "avec contraste, mit Kontrastmittel",
        "without": "without contrast, w/o contrast, wo contrast, no contrast, non-contrast, noncontrast, pre contrast, "
        "non-contrast enhanced, unenhanced, native, plain, sin contraste, sem contraste, sans contraste, "
        "ohne Kontrastmittel",
        "both": "with and without contrast, without and with contrast, with/without contrast, w/wo contrast, "
        "w/ and w/o contrast, pre and post contrast, con y sin contraste, sin y con contraste, com e sem contraste, "
        "avec et sans contraste, mit und ohne Kontrastmittel",
    },
}


def build_standard_glossary(spark: SparkSession) -> DataFrame:
    """Return the vocabulary as a DataFrame with `term`, `facet` and `meaning` columns."""
    rows = [
        {"term": term, "facet": facet, "meaning": meaning}
        for facet, meanings in VOCABULARY.items()
        for meaning, terms in meanings.items()
        for term in terms.split(", ")
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
