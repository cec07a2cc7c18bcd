from beatline.cli import main

raise SystemExit(main())
