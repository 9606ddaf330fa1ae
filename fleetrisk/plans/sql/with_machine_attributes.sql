-- Distinct replacements of registered machines with model and age.
WITH clean_maintenance AS (
    SELECT DISTINCT datetime, machineID, comp FROM maintenance
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
clean_machines AS (
    SELECT DISTINCT machineID, model, age FROM machines WHERE machineID IS NOT NULL
)
SELECT m.datetime, m.machineID, m.comp, r.model, r.age
FROM clean_maintenance m JOIN clean_machines r ON r.machineID = m.machineID
