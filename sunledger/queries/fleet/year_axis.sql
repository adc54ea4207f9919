-- uses: annual_energy
SELECT DISTINCT kind, year FROM annual_energy SEMI JOIN sites USING (site_id)
